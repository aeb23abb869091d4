"""Structured Streaming versions of the ingest, load and live ridership views."""
