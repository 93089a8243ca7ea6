"""Data sinks: Parquet tables, insert-only history tables and CSV exports."""
