"""Structured Streaming jobs: continuous ingest and the live views of the school's monitor."""
