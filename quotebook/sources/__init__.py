"""Readers: Parquet tables, download responses and per-symbol CSV files."""
