"""Readers and writers for source tables, lookup CSVs, Parquet layers and event files."""
