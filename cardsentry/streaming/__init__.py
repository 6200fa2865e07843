"""Structured Streaming jobs: the screening stream and the raw record tap."""
