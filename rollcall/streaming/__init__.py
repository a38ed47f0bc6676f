"""Structured Streaming jobs: archive ingest and a live attendance board."""
