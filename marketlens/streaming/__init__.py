"""Structured Streaming jobs: bar ingest, feature upkeep, settlement and the change feed."""
