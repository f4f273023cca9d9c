"""Batch lookups for a table of requests, each with a `request_id`, a `ticker`, a `start_date` and an `end_date`.

Each lookup returns exactly one row per request, with nulls where there is no match.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_sub,
    desc,
    explode,
    expr,
    last,
    when,
)

from pacesetter.functions.dates import month_start
from pacesetter.functions.returns import (
    sum_dividends_between,
    count_payouts_through,
    return_between,
    cumulative_dividends,
)
from pacesetter.operators import series
from pacesetter.operators.skew import salted_join, repartition_by_key

_ZERO_DIVIDEND_TOTALS = (
    "named_struct('snap_date', start_date, 'paid', 0L, 'outsized', array())"
)


def as_of_join(
    requests: DataFrame,
    daily_series: DataFrame,
    value: Column,
    cutoffs: Mapping[str, str],
    *,
    forward: bool = False,
) -> DataFrame:
    """Join each request to its ticker's last value strictly before a date or, if `forward`, the first on or after it.

    The search range is unbounded. Only the distinct requested dates are sorted into a ticker's series, so the rows per
    ticker are bounded by the number of calendar days, regardless of the number of requests.

    Args:
        daily_series: a time series with at most a few rows per `ticker` and `snap_date`.
        value: the expression to look up in `daily_series`. Must be null when a row's non-key columns are null.
        cutoffs: maps each output column to the date column of `requests` to search from.
    """
    # The window frame includes the current date, so a backward search starts one day before the cutoff.
    window = (
        Window.partitionBy("ticker").orderBy(desc("snap_date"))
        if forward
        else series.ticker_date_window()
    )
    lookup_keys = (
        requests.select("ticker", explode(array(*cutoffs.values())).alias("cutoff"))
        .dropna()
        .distinct()
        .withColumn("snap_date", date_sub("cutoff", 0 if forward else 1))
    )
    results = (
        repartition_by_key(
            daily_series.unionByName(lookup_keys, allowMissingColumns=True), "ticker"
        )
        .withColumn("answer", value)
        .withColumn("answer", last("answer", ignorenulls=True).over(window))
        .filter("cutoff IS NOT NULL")
        .selectExpr("ticker", "cutoff AS snap_date", "answer")
    )
    return _join_lookup_results(requests, results, cutoffs)


def lookup_prior_closes(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Look up the last trading day strictly before each request's end date, and its close."""
    joined = as_of_join(
        requests, series.get_daily_closes(prices), _dated_close(), {"found": "end_date"}
    )
    return joined.selectExpr(
        "request_id", "found.snap_date AS prior_date", "found.close"
    )


def lookup_next_month_closes(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Look up the first trading day after the month of each request's start date, and its close."""
    requests = requests.withColumn(
        "next_month", add_months(month_start("start_date"), 1)
    )
    joined = as_of_join(
        requests,
        series.get_daily_closes(prices),
        _dated_close(),
        {"found": "next_month"},
        forward=True,
    )
    return joined.selectExpr(
        "request_id", "found.snap_date AS next_date", "found.close"
    )


def lookup_closes_on_dates(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Look up the closes on each request's exact start and end dates."""
    closes = series.get_daily_closes(prices).withColumnRenamed("close", "answer")
    joined = _join_lookup_results(
        requests, closes, {"start_close": "start_date", "end_close": "end_date"}
    )
    return joined.select("request_id", "start_close", "end_close")


def compute_period_dividends(
    requests: DataFrame, dividends: DataFrame, *, include_start: bool
) -> DataFrame:
    """Count and sum the dividends in each request's period. The sum is null if there are none.

    Both come from two lookups in a schedule of running totals, so a fund that pays daily costs little more than others.
    """
    cumulative_cols = cumulative_dividends(col("amount"), series.ticker_date_window())
    running_totals = series.get_daily_dividends(dividends).select(
        "ticker", "snap_date", *cumulative_cols
    )
    prior_payout_count = count_payouts_through(
        "schedule", "start_date - 1" if include_start else "start_date"
    )
    opening_totals = expr(
        f"coalesce(get(schedule, before - 1), {_ZERO_DIVIDEND_TOTALS})"
    )
    period_total = sum_dividends_between(
        opening_totals, expr("get(schedule, through - 1)")
    )
    return (
        salted_join(
            requests, series.build_payout_schedules(running_totals), ["ticker"], "left"
        )
        .withColumns(
            {
                "before": prior_payout_count,
                "through": count_payouts_through("schedule", "end_date"),
            }
        )
        .select(
            "request_id",
            expr("greatest(through - before, 0L) AS payments"),
            when(expr("through > before"), period_total).alias("total_amount"),
        )
    )


def compute_period_returns(
    requests: DataFrame, prices: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Compute the total return between the last closes before each request's two dates. `status` explains null results."""
    daily_series = series.union_closes_and_dividends(
        series.get_daily_closes(prices), dividends
    )
    status = """CASE WHEN ticker IS NULL OR (start_date <= end_date) IS NOT TRUE THEN 'invalid'
                     WHEN start_mark IS NULL THEN 'no_history' ELSE 'ok' END"""
    start, end = (
        expr(f"IF(status = 'ok', {mark}, NULL)") for mark in ("start_mark", "end_mark")
    )
    return (
        as_of_join(
            requests,
            daily_series,
            series.running_mark(),
            {"start_mark": "start_date", "end_mark": "end_date"},
        )
        .withColumn("status", expr(status))
        .select(
            "request_id",
            "status",
            start["snap_date"].alias("from_date"),
            end["snap_date"].alias("to_date"),
            sum_dividends_between(start, end).alias("dividends"),
            return_between(start, end).alias("return_pct"),
        )
    )


def _dated_close() -> Column:
    return expr("IF(close IS NULL, NULL, struct(snap_date, close))")


def _join_lookup_results(
    requests: DataFrame, results: DataFrame, date_cols: Mapping[str, str]
) -> DataFrame:
    """Left-join the results on each date column. The joins share one hot-key count, so Spark computes it only once."""
    joined = requests
    lookup_keys = requests.select("ticker", explode(array(*date_cols.values())))
    for output_col, date_col in date_cols.items():
        lookup = results.selectExpr(
            "ticker", f"snap_date AS {date_col}", f"answer AS {output_col}"
        )
        joined = salted_join(
            joined,
            lookup,
            ["ticker", date_col],
            "left",
            keys_from=lookup_keys.toDF("ticker", date_col),
        )
    return joined
