"""Structured Streaming jobs over feed folders."""
