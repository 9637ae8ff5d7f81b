"""Structured Streaming jobs over a line stream."""
