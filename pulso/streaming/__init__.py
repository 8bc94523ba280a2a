"""Structured Streaming versions of ingest, landing and the marts."""
