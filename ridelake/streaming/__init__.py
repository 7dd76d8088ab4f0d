"""Structured Streaming jobs over trip file deliveries as they land."""
