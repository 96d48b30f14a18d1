"""Incremental processing with Structured Streaming (available-now triggers)."""
