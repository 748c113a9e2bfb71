"""Structured Streaming jobs for continuous replication and live reporting."""
