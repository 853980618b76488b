"""Data sources and sinks: Parquet folders, the landing zone, lookup files and committed tables."""
