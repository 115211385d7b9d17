"""I/O for Parquet tables, CSV files, stage checkpoints and scratch directories."""
