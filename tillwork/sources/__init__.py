"""Data sources and sinks: Parquet folders, order files and databases."""
