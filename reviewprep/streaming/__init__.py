"""Incremental processing of review part files as they arrive (Structured Streaming)."""
