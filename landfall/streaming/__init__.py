"""Structured Streaming jobs: inventory totals and continuous landing."""
