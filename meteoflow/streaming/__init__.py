"""Structured Streaming versions of the ingest, quality and summary jobs."""
