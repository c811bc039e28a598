"""Structured Streaming jobs over the broker topic."""
