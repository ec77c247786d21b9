"""Structured Streaming jobs: ingest, staging and running counters."""
