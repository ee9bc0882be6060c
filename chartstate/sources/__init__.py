"""Data sources and sinks: logs, saved pages, Parquet tables and databases."""
