"""Structured Streaming ingest of the transaction event bus."""
