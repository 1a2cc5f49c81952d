"""Structured Streaming jobs for ingestion and live monitoring."""
