"""Structured Streaming jobs that incrementally update the store, the star schema and the monitoring tables."""
