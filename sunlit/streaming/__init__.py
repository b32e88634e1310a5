"""Structured Streaming jobs over posted JSON records."""
