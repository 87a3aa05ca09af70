"""Structured Streaming jobs over arriving update loads."""
