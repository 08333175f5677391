"""Readers for Parquet extracts, SQLite databases and CSV files."""
