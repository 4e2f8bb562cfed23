"""Structured Streaming jobs that incrementally maintain counts, baskets and patterns."""
