"""Table folders, the versioned Parquet warehouse, and CSV readers and writers."""
