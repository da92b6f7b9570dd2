"""Domain jobs: each reads named tables from a folder and returns a DataFrame."""
