"""Structured Streaming jobs over the live event feed."""
