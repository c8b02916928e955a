"""Readers and writers for input directories, Parquet tables and the store."""
