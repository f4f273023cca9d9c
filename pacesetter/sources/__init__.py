"""Readers for Parquet inputs, landed files and directories of CSV downloads."""
