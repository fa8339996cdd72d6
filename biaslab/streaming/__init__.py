"""Structured Streaming jobs over arriving files: line ingestion and live rating aggregates."""
