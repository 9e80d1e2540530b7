"""Structured Streaming ingestion of exposure deliveries."""
