"""I/O for raw files, Parquet tables, the store and scratch space."""
