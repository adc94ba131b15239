"""Structured Streaming jobs over the click record stream."""
