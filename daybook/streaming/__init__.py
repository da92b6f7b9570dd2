"""Structured Streaming forms of the polling loads."""
