"""Structured Streaming jobs: ingestion with quarantine, archives and zone windows."""
