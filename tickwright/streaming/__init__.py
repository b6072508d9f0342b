"""Structured Streaming and incremental forms of the quote jobs."""
