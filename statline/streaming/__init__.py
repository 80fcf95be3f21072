"""Structured Streaming jobs: incremental ingestion and running aggregates that survive
stops and restarts through their checkpoints."""
