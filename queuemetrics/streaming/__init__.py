"""Structured Streaming jobs over arriving interval rows."""
