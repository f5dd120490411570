"""Structured Streaming jobs over raw transaction records."""
