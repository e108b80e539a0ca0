"""Structured Streaming jobs: progress lives in a checkpoint, results in merge-on-read tables."""
