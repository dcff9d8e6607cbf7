"""Readers and writers: Parquet tables, uploaded CSV files and exports."""
