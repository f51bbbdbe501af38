"""Structured Streaming forms of the stateful ingest jobs."""
