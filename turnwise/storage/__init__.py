"""Output storage: Parquet tables, standalone files and the shared scratch directory."""
