"""Structured Streaming jobs for ingestion, continuous sync and live tables."""
