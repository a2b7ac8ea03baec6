"""Structured Streaming jobs: the line ingest and running views over the line stream."""
