"""Incremental ingest and continuously maintained results (Structured Streaming)."""
