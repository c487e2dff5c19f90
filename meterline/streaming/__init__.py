"""Structured Streaming jobs: keyed upsert tables, the archive stream,
incremental (available-now) runs and the multi-query pipeline."""
