"""Partitioned Parquet table sinks with append, overwrite, merge and compaction support."""
