"""Structured Streaming variants of the load and refresh."""
