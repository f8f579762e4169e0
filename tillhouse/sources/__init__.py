"""Readers and writers for CSV exports, Parquet tables, spreadsheets and scratch storage."""
