"""Sinks: Parquet tables with atomic commits, scratch space, and the Spark catalog."""
