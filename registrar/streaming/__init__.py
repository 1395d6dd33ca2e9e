"""Structured Streaming ingestion of landed sheet lines."""
