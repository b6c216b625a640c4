"""Structured Streaming jobs: event ingest, running totals, attribution and publishing."""
