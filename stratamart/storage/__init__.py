"""Storage layer: file system paths, Parquet tables with atomic commits, control records and scratch space."""
