"""Structured Streaming jobs: ingestion, windowed counts, live availability, apply."""
