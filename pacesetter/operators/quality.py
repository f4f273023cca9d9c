"""Data quality checks on the stored history: invalid rows, suspect dividends, trading gaps and price jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
)

from pacesetter.functions.dates import month_number
from pacesetter.functions.numbers import finite_or_null
from pacesetter.functions.text import true_condition_names
from pacesetter.functions.tickers import extract_exchange
from pacesetter.operators import series
from pacesetter.operators.skew import salted_join, repartition_by_key
from pacesetter.schemas import DAY_KEY
from pacesetter.storage.scratch import materialize

# A price change is a jump if the ratio of the larger close to the smaller exceeds this threshold.
JUMP_RATIO = 1.5

# Row-level failure conditions, evaluated after non-finite prices are replaced with null.
_PRICE_CHECKS = {
    "missing_close": "close IS NULL",
    "nonpositive_close": "close <= 0",
    "bad_range": "open + high + low + close IS NOT NULL AND (least(open, close) < low OR greatest(open, close) > high)",
    "negative_volume": "volume < 0",
}

_DIVIDEND_CHECKS = {
    "conflicting": "amount < highest",
    "nonpositive": "amount <= 0",
    "outsized": "previous_close > 0 AND amount * 4 >= previous_close",
    "no_close_that_day": "NOT next_date <=> snap_date",
}


def audit_prices(prices: DataFrame) -> DataFrame:
    """Count each ticker's undated, duplicate and invalid rows, and its dates with conflicting closes."""
    daily_stats = (
        prices.withColumns(
            {name: finite_or_null(name) for name in ("open", "high", "low", "close")}
        )
        .groupBy(DAY_KEY)
        .agg(
            expr("count(*) AS day_rows"),
            expr("min(close) < max(close) AS conflicts"),
            *(
                expr(f"count_if({condition}) AS {check_name}")
                for check_name, condition in _PRICE_CHECKS.items()
            ),
        )
    )
    return daily_stats.groupBy("ticker").agg(
        expr("sum(day_rows) AS total_rows"),
        expr("sum(IF(snap_date IS NULL, day_rows, 0)) AS undated_rows"),
        expr("sum(IF(snap_date IS NULL, 0, day_rows - 1)) AS surplus_rows"),
        expr("count_if(snap_date IS NOT NULL AND conflicts) AS conflicting_dates"),
        *(expr(f"sum({check_name}) AS {check_name}") for check_name in _PRICE_CHECKS),
    )


def find_suspect_dividends(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Return one row per deduplicated dividend and failed check (`problem`), with its `amount` and previous close."""
    payouts = (
        series.filter_valid_rows(dividends, "amount")
        .groupBy(DAY_KEY)
        .agg(expr("min(amount) AS amount"), expr("max(amount) AS highest"))
    )
    dividend_first_window = Window.partitionBy("ticker").orderBy(
        "snap_date", asc_nulls_first("close")
    )
    window_cols = {
        "previous_close": last("close", ignorenulls=True).over(dividend_first_window),
        "next_date": lead("snap_date").over(dividend_first_window),
    }
    return (
        repartition_by_key(
            series.get_daily_closes(prices).unionByName(
                payouts, allowMissingColumns=True
            ),
            "ticker",
        )
        .withColumns(window_cols)
        .filter("amount IS NOT NULL")
        .select(
            *DAY_KEY,
            explode(true_condition_names(_DIVIDEND_CHECKS)).alias("problem"),
            "amount",
            "previous_close",
        )
    )


def build_exchange_calendars(prices: DataFrame) -> DataFrame:
    """Build a calendar per `exchange` from the dates any of its tickers traded, numbered sequentially as `open_day`."""
    days = (
        series.filter_valid_rows(prices, "close")
        .select(extract_exchange("ticker").alias("exchange"), "snap_date")
        .distinct()
    )
    return days.withColumn(
        "open_day",
        row_number().over(Window.partitionBy("exchange").orderBy("snap_date")),
    )


def find_trading_gaps(prices: DataFrame) -> DataFrame:
    """Find gaps between a ticker's consecutive trading days during which its exchange was open.

    `empty_months` counts the whole months in a gap, for which a report would use a stale close.
    """
    calendars = materialize(build_exchange_calendars(prices), "calendars")
    candidate_gaps = (
        series.filter_valid_rows(prices, "close")
        .select(DAY_KEY)
        .distinct()
        .withColumn("last_seen", lag("snap_date").over(series.ticker_date_window()))
        .filter("datediff(snap_date, last_seen) > 1")
        .withColumns(
            {"next_seen": col("snap_date"), "exchange": extract_exchange("ticker")}
        )
    )
    numbered_gaps = candidate_gaps
    for date_col in ("last_seen", "next_seen"):
        day_numbers = calendars.selectExpr(
            "exchange", f"snap_date AS {date_col}", f"open_day AS {date_col}_number"
        )
        numbered_gaps = salted_join(
            numbered_gaps, day_numbers, ["exchange", date_col], keys_from=candidate_gaps
        )
    months_between = month_number("next_seen") - month_number("last_seen") - 1
    return numbered_gaps.select(
        "ticker",
        "last_seen",
        "next_seen",
        expr("next_seen_number - last_seen_number - 1L AS missed_days"),
        greatest(months_between, lit(0)).cast("bigint").alias("empty_months"),
    ).filter("missed_days > 0")


def find_price_jumps(prices: DataFrame) -> DataFrame:
    """Find jumps beyond `JUMP_RATIO` between consecutive positive closes, and classify them by `kind`.

    A `spike` reverts on the next trading day, which is labelled `recovery`. A `shift` persists. An `open` jump has no
    later close yet.
    """

    def is_jump(left_col: str, right_col: str) -> str:
        return f"({left_col} > {JUMP_RATIO}D * {right_col} OR {right_col} > {JUMP_RATIO}D * {left_col})"

    lead_offsets = {"earlier_close": -2, "previous_close": -1, "next_close": 1}
    kind_sql = f"""CASE WHEN NOT {is_jump("earlier_close", "close")} THEN 'recovery'
                    WHEN next_close IS NULL THEN 'open'
                    WHEN NOT {is_jump("next_close", "previous_close")} THEN 'spike' ELSE 'shift' END"""
    return (
        repartition_by_key(
            series.get_daily_closes(prices.filter("close > 0")), "ticker"
        )
        .withColumns(
            {
                name: lead("close", offset).over(series.ticker_date_window())
                for name, offset in lead_offsets.items()
            }
        )
        .filter(is_jump("close", "previous_close"))
        .selectExpr(
            *DAY_KEY,
            "previous_close",
            "close",
            "close / previous_close AS ratio",
            f"{kind_sql} AS kind",
        )
    )
