"""Structured Streaming jobs that keep `Store` tables up to date. Results are independent of micro-batch boundaries."""
