"""Structured Streaming jobs over landed observation lines."""
