"""Structured Streaming jobs over drone feeds."""
