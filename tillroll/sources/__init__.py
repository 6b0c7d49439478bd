"""Readers and writers for CSV exports, Parquet tables, marts, scratch tables and persisted state."""
