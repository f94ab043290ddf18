"""Structured Streaming jobs over the service request feed."""
