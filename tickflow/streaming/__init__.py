"""Structured Streaming jobs over the topic and the landed API responses."""
