"""Structured Streaming jobs: deduplication, running revenue, file loading."""
