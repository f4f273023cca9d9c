"""Per-fund returns and price series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacesetter.operators import returns, series
from pacesetter.sources.tables import read_table, read_tables


def trailing_total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12-month total return per fund and report month, with the underlying closes and dividends."""
    return returns.compute_trailing_returns(
        *read_tables(spark, data_dir, "prices", "dividends")
    )


def daily_trailing_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's 12-month total return as of every trading day, for intra-month monitoring."""
    return returns.compute_daily_trailing_returns(
        *read_tables(spark, data_dir, "prices", "dividends")
    )


def month_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last trading days and their closes for each fund and month."""
    return series.get_month_bounds(read_table(spark, data_dir, "prices")).selectExpr(
        "ticker",
        "month",
        "first_bar.snap_date AS first_date",
        "last_bar.snap_date AS last_date",
        "first_bar.close AS first_close",
        "first_bar.close_adj AS first_adj",
        "last_bar.close AS last_close",
        "last_bar.close_adj AS last_adj",
        "trading_days",
    )


def rebuild_adjusted_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes for all subsequent dividends. Stored adjusted closes only reflect those up to their load date."""
    return returns.compute_adjusted_closes(
        *read_tables(spark, data_dir, "prices", "dividends")
    )


def money_weighted_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fund's annualized money-weighted return over its full history, accounting for dividend timing."""
    return returns.compute_money_weighted_returns(
        *read_tables(spark, data_dir, "prices", "dividends")
    )
