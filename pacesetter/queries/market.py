"""Screens and statistics over all stored funds, regardless of basket membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacesetter.models.clusters import cluster_funds
from pacesetter.operators import market
from pacesetter.operators.returns import compute_returns_with_outcome
from pacesetter.queries.returns import trailing_total_return
from pacesetter.sources.tables import read_table, read_tables


def market_top_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each month's ten highest 12-month total returns among funds that still trade."""
    return market.get_top_returns(trailing_total_return(spark, data_dir))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of 12-month returns for each month, as a benchmark for leader returns."""
    return market.compute_return_quantiles(trailing_total_return(spark, data_dir))


def momentum_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each month's rank correlation between trailing 12-month returns and that month's price changes."""
    return market.compute_momentum_correlations(
        compute_returns_with_outcome(
            *read_tables(spark, data_dir, "prices", "dividends")
        )
    )


def fund_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group funds into four clusters with similar price movements. A diversified basket would hold one from each."""
    return cluster_funds(read_table(spark, data_dir, "prices"))
