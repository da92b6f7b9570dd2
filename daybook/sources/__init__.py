"""Readers (``files``) and writers that report what they wrote (``sinks``)."""
