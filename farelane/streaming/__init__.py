"""Structured Streaming versions of the ingestion, build and model jobs."""
