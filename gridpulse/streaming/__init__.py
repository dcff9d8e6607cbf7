"""Structured Streaming jobs: continuous ingestion, hourly load and daily stress."""
