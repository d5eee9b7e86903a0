"""Structured Streaming jobs for incoming CSV files and order change events."""
