"""Parquet tables on any file system that Spark can write to, and scratch space for intermediate results."""
