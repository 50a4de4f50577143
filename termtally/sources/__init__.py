"""Readers and writers for directory trees, tab-separated layouts, Parquet tables and saved models."""
