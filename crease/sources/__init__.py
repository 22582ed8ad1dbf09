"""Readers and writers: Parquet and CSV feeds, ZIP archives, catalog tables."""
