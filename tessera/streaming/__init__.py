"""Structured Streaming jobs: incremental word counts, viewing deduplication,
per-title hours, completion rates and retail file ingestion, each restartable
from its checkpoint."""
