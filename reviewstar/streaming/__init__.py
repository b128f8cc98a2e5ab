"""Structured Streaming jobs over arriving review lines and landed files."""
