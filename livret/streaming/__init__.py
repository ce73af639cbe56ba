"""Structured Streaming jobs: panel ingestion and the live default roll-up."""
