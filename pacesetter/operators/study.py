"""Compare methods of calculating the one-year return against issuers' published returns.

A method combines a start convention and a price basis. Here the year ends on the last bar of `month`, so it covers
the same period as the following report month. Unlike in the monthly report, the dividend window of the nine methods
includes the start date.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    first,
    inline,
    last,
    lit,
    struct,
)

from pacesetter.functions.dates import month_number
from pacesetter.functions.numbers import is_finite, round_scaled
from pacesetter.functions.returns import (
    sum_payouts,
    filter_payouts_between,
    total_return_pct,
)
from pacesetter.operators import series

# Convention -> (start bar, maximum months back, minimum months back) for finding the start of the period.
CONVENTIONS = {
    "same_first_last": ("first_bar", 12, 12),
    "same_last_last": ("last_bar", 12, 12),
    "next_first_last": ("first_bar", 11, 0),
}

# Basis -> (price column, whether dividends are subtracted from the start price).
PRICE_BASES = {
    "close": ("close", False),
    "close_adj": ("close_adj", False),
    "close_dividends": ("close", True),
}

MONTH_KEY = ["ticker", "month"]
METHOD_KEY = ["convention", "basis"]


def deduplicate_published_returns(published_df: DataFrame) -> DataFrame:
    """Return the lowest finite `published_pct` for each ticker and month."""
    valid_df = published_df.filter("month IS NOT NULL").filter(
        is_finite("published_pct")
    )
    return valid_df.groupBy(MONTH_KEY).agg(expr("min(published_pct) AS published_pct"))


def first_value_in_lookback(
    value: Column | str, max_months_back: int, min_months_back: int
) -> Column:
    """Return the earliest value in a lookback window of months. Expects one row per ticker and `month_number`."""
    lookback_window = (
        Window.partitionBy("ticker")
        .orderBy("month_number")
        .rangeBetween(-max_months_back, -min_months_back)
    )
    return first(value).over(lookback_window)


def compute_returns_by_method(
    prices_df: DataFrame,
    dividends_df: DataFrame,
    conventions: Iterable[str] = CONVENTIONS,
) -> DataFrame:
    """Compute `return_pct` by convention and basis for each ticker and month that has a start and an end bar."""
    start_structs = [
        struct(
            lit(convention).alias("convention"),
            first_value_in_lookback(*CONVENTIONS[convention]).alias("start"),
        )
        for convention in conventions
    ]
    start, end = col("start"), col("last_bar")
    dividends_paid = sum_payouts(
        filter_payouts_between(
            "schedule", start["snap_date"], end["snap_date"], include_start=True
        )
    )
    returns_by_basis = {
        basis: total_return_pct(
            start[price_col], end[price_col], col("paid") if subtract_dividends else 0.0
        )
        for basis, (price_col, subtract_dividends) in PRICE_BASES.items()
    }
    return (
        series.get_month_bounds(prices_df)
        .withColumn("month_number", month_number("month"))
        .withColumn("starts", array(*start_structs))
        .join(
            series.build_payout_schedules(series.get_daily_dividends(dividends_df)),
            "ticker",
            "left",
        )
        .selectExpr(*MONTH_KEY, "last_bar", "schedule", "inline(starts)")
        .filter("start IS NOT NULL")
        .withColumn("paid", dividends_paid)
        .select("*", _unpivot(returns_by_basis).alias("basis", "return_pct"))
        .selectExpr(
            *MONTH_KEY,
            *METHOD_KEY,
            "start.snap_date AS start_date",
            "last_bar.snap_date AS end_date",
            "return_pct",
        )
    )


def compute_method_errors(returns_df: DataFrame, published_df: DataFrame) -> DataFrame:
    """Join computed returns to published returns and add the signed `error`, rounded to one decimal."""
    error = round_scaled(expr("return_pct - published_pct"), 1)
    joined_df = returns_df.join(deduplicate_published_returns(published_df), MONTH_KEY)
    return joined_df.select(
        *MONTH_KEY, *METHOD_KEY, "return_pct", "published_pct", error.alias("error")
    )


def pivot_errors_by_convention(errors_df: DataFrame) -> DataFrame:
    """Pivot to one row per ticker, month and basis, with an error column for each convention."""
    error_cols = (
        expr(f"max(IF(convention = '{name}', error, NULL)) AS {name}_err")
        for name in CONVENTIONS
    )
    return errors_df.groupBy(*MONTH_KEY, "basis", "published_pct").agg(*error_cols)


def rank_methods(errors_df: DataFrame) -> DataFrame:
    """Return each method's mean and median absolute error and `rank`, over the cases where all nine have a result.

    Errors are multiples of 0.1, so they are first aggregated into a histogram. The exact median is computed from
    that, which avoids shuffling all of a method's cases into one partition.
    """
    method_window = Window.partitionBy(METHOD_KEY)
    histogram_df = (
        errors_df.withColumn(
            "answered", count("error").over(Window.partitionBy(MONTH_KEY))
        )
        .filter(col("answered") == len(CONVENTIONS) * len(PRICE_BASES))
        .groupBy(*METHOD_KEY, expr("rint(abs(error) * 10) AS tenths"))
        .count()
        .withColumns(
            {
                "so_far": F.sum("count").over(method_window.orderBy("tenths")),
                "cases": F.sum("count").over(method_window),
            }
        )
    )
    totals_df = histogram_df.groupBy(*METHOD_KEY, "cases").agg(
        expr("sum(tenths * count) AS total"),
        expr("min(tenths) FILTER (WHERE 2 * so_far >= cases) AS lower_middle"),
        expr("min(tenths) FILTER (WHERE 2 * so_far > cases) AS upper_middle"),
        expr("sum(IF(tenths = 0, count, 0)) AS exact_hits"),
    )
    # Only nine rows remain, one per method, so collect_list is safe.
    return (
        totals_df.agg(expr("collect_list(struct(*)) AS methods"))
        .selectExpr("inline(methods)", "methods.total AS totals")
        .selectExpr(
            *METHOD_KEY,
            "cases",
            "total / cases / 10 AS mean_abs_error",
            "(lower_middle + upper_middle) / 20 AS median_abs_error",
            "exact_hits",
            "1L + size(filter(totals, other -> other < total)) AS rank",
        )
    )


def join_published_to_closes(
    prices_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Join each published return to the positive month-end closes at the `start` and `end` of its year."""
    return (
        series.get_month_end_closes(prices_df)
        .filter("close > 0")
        .withColumns(
            {"month_number": month_number("month"), "end": struct("snap_date", "close")}
        )
        .withColumn("start", first_value_in_lookback("end", 12, 12))
        .filter("start IS NOT NULL")
        .join(deduplicate_published_returns(published_df), MONTH_KEY)
        .select(*MONTH_KEY, "published_pct", "start", "end")
    )


def compare_dividend_treatments(
    prices_df: DataFrame, dividends_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Compare each published return to the annual return with dividends ignored, subtracted and reinvested.

    A dividend is reinvested at the last close on or before its date. If that isn't positive, `reinvested_pct` is null.
    """
    priced_payouts_df = (
        series.union_closes_and_dividends(
            series.get_daily_closes(prices_df), dividends_df
        )
        .withColumn(
            "close", last("close", ignorenulls=True).over(series.ticker_date_window())
        )
        .filter("amount IS NOT NULL")
    )
    start, end = col("start"), col("end")
    units_expr = """aggregate(schedule, 1D, (units, payout) ->
                         IF(payout.close > 0, units * (1 + payout.amount / payout.close), NULL))"""
    return (
        join_published_to_closes(prices_df, published_df)
        .join(series.build_payout_schedules(priced_payouts_df), "ticker", "left")
        .withColumn(
            "schedule",
            filter_payouts_between("schedule", start["snap_date"], end["snap_date"]),
        )
        .select(
            *MONTH_KEY,
            "published_pct",
            total_return_pct(start["close"], end["close"]).alias("price_pct"),
            total_return_pct(
                start["close"], end["close"], sum_payouts("schedule")
            ).alias("subtracted_pct"),
            ((end["close"] / start["close"] * expr(units_expr) - 1) * 100).alias(
                "reinvested_pct"
            ),
        )
    )


def _unpivot(values: dict[str, Column]) -> Column:
    pairs = (
        struct(lit(name).alias("name"), value.alias("value"))
        for name, value in values.items()
    )
    return inline(array(*pairs))
