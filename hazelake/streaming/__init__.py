"""Structured Streaming jobs for continuous ingestion and incrementally updated tables."""
