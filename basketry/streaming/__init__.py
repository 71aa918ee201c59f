"""Structured Streaming jobs over delta feed deliveries."""
