"""Reading tables and writing path-based parquet tables."""
