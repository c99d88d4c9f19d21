"""Structured Streaming jobs that update tables and serve requests as they arrive."""
