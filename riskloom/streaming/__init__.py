"""Structured Streaming jobs: ingest, enrichment, scoring and live monitoring."""
