"""Sinks with atomic writes: batch-loaded Parquet tables and single-file CSV output."""
