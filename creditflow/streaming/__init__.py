"""Structured Streaming jobs: the scorer, the landing join, redelivery removal and the
per-batch merges, each restartable from its checkpoint."""
