"""Incremental processing of survey exports as they arrive (Structured Streaming)."""
