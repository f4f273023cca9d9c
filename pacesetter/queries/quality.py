"""Data quality checks on the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacesetter.operators import quality, splits
from pacesetter.sources.tables import read_table, read_tables


def price_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, missing values and invalid bars per ticker."""
    return quality.audit_prices(read_table(spark, data_dir, "prices"))


def suspect_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag dividends for manual review: conflicting, non-positive, at least 25% of price, or on a non-trading day."""
    return quality.find_suspect_dividends(
        *read_tables(spark, data_dir, "prices", "dividends")
    )


def trading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps to backfill: days on which a fund has no price but others on its exchange do."""
    return quality.find_trading_gaps(read_table(spark, data_dir, "prices"))


def price_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find close-to-close jumps that would distort returns, and classify them as bad ticks or level shifts."""
    return quality.find_price_jumps(read_table(spark, data_dir, "prices"))


def unit_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unrecorded splits that a repair would restate, and unconfirmed level shifts that need manual review."""
    return splits.find_splits(
        *read_tables(spark, data_dir, "prices", "dividends", "published_returns")
    )
