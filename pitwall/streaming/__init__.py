"""Continuous ingestion of the lap feed with Structured Streaming."""
