"""Readers with declared schemas, ingest jobs and sinks."""
