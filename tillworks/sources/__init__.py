"""Readers and writers for Parquet tables, CSV files, the published store and keyed tables."""
