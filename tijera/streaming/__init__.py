"""Structured Streaming jobs over files arriving in landing folders."""
