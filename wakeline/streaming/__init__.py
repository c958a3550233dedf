"""Structured Streaming jobs: the load per micro-batch and continuous quality monitors."""
