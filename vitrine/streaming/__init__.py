"""Structured Streaming jobs over arriving receipt lines."""
