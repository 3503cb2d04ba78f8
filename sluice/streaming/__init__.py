"""Structured Streaming jobs over a stream of landing notifications."""
