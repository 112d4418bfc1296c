"""Structured Streaming versions of the ingest, labelling and scoring jobs."""
