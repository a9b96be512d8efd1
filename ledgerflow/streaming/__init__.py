"""Structured Streaming jobs: continuous landing and incremental mart refresh."""
