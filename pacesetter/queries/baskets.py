"""Basket composition and validation queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacesetter.operators import baskets, correlations, groups
from pacesetter.sources.tables import read_table, read_tables


def scan_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per basket and ticker, with its list position, symbol and description."""
    return baskets.build_universe(read_table(spark, data_dir, "baskets")).drop(
        "listings"
    )


def basket_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers to fix before a run: unknown, lacking enough history, stale, unnamed, ambiguous or duplicated."""
    return baskets.find_readiness_problems(
        *read_tables(spark, data_dir, "baskets", "prices")
    )


def basket_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of monthly returns for the funds in each basket."""
    return correlations.basket_correlations(
        *read_tables(spark, data_dir, "baskets", "prices")
    )


def refresh_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group baskets that must be refreshed in the same run because loading one advances another's watermark."""
    return groups.refresh_groups(read_table(spark, data_dir, "baskets"))
