"""Structured Streaming jobs over the live feed of payment messages."""
