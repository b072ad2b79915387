"""Structured Streaming jobs over the gateway feed."""
