"""Lookup queries that return one row per request in the `lookups` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacesetter.operators import lookups
from pacesetter.sources.tables import read_tables


def asof_prior_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund's last trading day and close before the request's end date, with no lookback limit."""
    return lookups.lookup_prior_closes(
        *read_tables(spark, data_dir, "lookups", "prices")
    )


def asof_next_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund's first trading day and close after the request's start month, with no lookahead limit."""
    return lookups.lookup_next_month_closes(
        *read_tables(spark, data_dir, "lookups", "prices")
    )


def close_on_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund's closes on the request's exact start and end dates, with no fallback to nearby days."""
    return lookups.lookup_closes_on_dates(
        *read_tables(spark, data_dir, "lookups", "prices")
    )


def dividends_half_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum dividends over (start_date, end_date], as in the monthly reports. The total is null if there are none."""
    return lookups.compute_period_dividends(
        *read_tables(spark, data_dir, "lookups", "dividends"), include_start=False
    )


def dividends_closed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum dividends over [start_date, end_date], as in the method study. The total is zero if there are none."""
    totals = lookups.compute_period_dividends(
        *read_tables(spark, data_dir, "lookups", "dividends"), include_start=True
    )
    return totals.fillna({"total_amount": 0.0})


def period_total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fund's total return over the requested period using the monthly report formula."""
    return lookups.compute_period_returns(
        *read_tables(spark, data_dir, "lookups", "prices", "dividends")
    )
