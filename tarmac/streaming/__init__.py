"""Structured Streaming jobs over flight export files as they arrive."""
