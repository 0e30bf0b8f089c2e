"""Structured Streaming jobs over the message topic and the lake."""
