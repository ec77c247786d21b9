"""Schemas, table readers, extract parsing, ingest and sinks."""
