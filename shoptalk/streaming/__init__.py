"""Structured Streaming jobs: running counts, event-time windows, deduplication and capture ingest."""
