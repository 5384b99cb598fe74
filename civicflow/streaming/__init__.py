"""Structured Streaming jobs over incoming documents."""
