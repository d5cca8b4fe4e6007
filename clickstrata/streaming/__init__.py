"""Structured Streaming jobs that update tables incrementally without dropping late-arriving data."""
