"""Output sinks for CSV, Parquet, encrypted files and incremental tables."""
