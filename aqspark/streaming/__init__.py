"""Structured Streaming versions of ingest, cleaning and the daily roll-up."""
