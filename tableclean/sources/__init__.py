"""Readers and writers: parquet tables, CSV exports, XLSX workbooks, column checks."""
