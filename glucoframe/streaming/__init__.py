"""Structured Streaming jobs: ingestion, dedupe, upsert, running counts and scoring."""
