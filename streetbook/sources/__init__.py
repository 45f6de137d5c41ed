"""Readers for Parquet tables, dBASE files and delimited dumps."""
