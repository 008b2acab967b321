"""Structured Streaming forms of the station jobs."""
