"""Structured Streaming versions of the ingest and snapshot jobs."""
