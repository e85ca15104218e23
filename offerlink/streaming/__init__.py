"""Structured Streaming jobs that update their outputs incrementally as input arrives."""
