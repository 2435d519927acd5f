"""Structured Streaming jobs: landing, deduplication, typing and refresh."""
