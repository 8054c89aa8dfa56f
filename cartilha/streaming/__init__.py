"""Structured Streaming ingestion of event files and streaming monitors."""
