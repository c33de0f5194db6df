"""Structured Streaming jobs over the API request log."""
