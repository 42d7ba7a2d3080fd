"""I/O for shared folders, landed CSV files and Parquet tables."""
