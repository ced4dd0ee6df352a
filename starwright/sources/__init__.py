"""Readers and writers for Parquet tables, CSV files and the shared scratch directory."""
