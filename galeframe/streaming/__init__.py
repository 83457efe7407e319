"""Structured Streaming jobs that update tables incrementally. Late-arriving data is never dropped."""
