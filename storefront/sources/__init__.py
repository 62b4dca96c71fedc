"""Readers and writers: Parquet folders, CSV exports, JDBC staging databases."""
