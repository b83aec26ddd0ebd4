"""Incremental updates to the Bronze, Silver and Gold layers with Structured Streaming."""
