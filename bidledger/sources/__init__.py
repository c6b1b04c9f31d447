"""Readers for all export formats: ZIP archives, CSV files, line tables and Parquet."""
