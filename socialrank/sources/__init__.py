"""Readers and writers: parquet tables, text graph files, JSON posts and versioned tables."""
