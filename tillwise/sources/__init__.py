"""Readers and writers for the store, published tables and CSV files."""
