"""Structured Streaming jobs: event ingest, death-report merge and streaming k-means."""
