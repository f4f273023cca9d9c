"""Build clean daily and monthly series from stored rows, which may have duplicates, conflicts or missing values.

Throughout this module, a row is valid if it has a ticker, a date and a finite value, and duplicates per ticker and
day resolve to the lowest value. No trading calendar is used: a trading day is any day with a valid close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    sort_array,
    struct,
    when,
)
from pyspark.sql.window import WindowSpec

from pacesetter.functions.dates import month_start
from pacesetter.functions.numbers import finite_or_null, is_finite
from pacesetter.functions.returns import cumulative_dividends
from pacesetter.operators.skew import min_struct_by, repartition_by_key
from pacesetter.schemas import DAY_KEY


def ticker_date_window() -> WindowSpec:
    """Return a window partitioned by ticker and ordered by date. Intended for series reduced to a few rows per day."""
    return Window.partitionBy("ticker").orderBy("snap_date")


def filter_valid_rows(df: DataFrame, value_col: str) -> DataFrame:
    """Keep rows that have a ticker, a date and a finite value in `value_col`."""
    return df.filter("ticker IS NOT NULL AND snap_date IS NOT NULL").filter(
        is_finite(value_col)
    )


def get_daily_closes(prices: DataFrame) -> DataFrame:
    """Deduplicate prices to one `close` per ticker and trading day."""
    return (
        repartition_by_key(filter_valid_rows(prices, "close"), *DAY_KEY)
        .groupBy(DAY_KEY)
        .agg(expr("min(close) AS close"))
    )


def get_daily_dividends(dividends: DataFrame) -> DataFrame:
    """Deduplicate dividends to one `amount` per ticker and day."""
    return (
        filter_valid_rows(dividends, "amount")
        .groupBy(DAY_KEY)
        .agg(expr("min(amount) AS amount"))
    )


def get_month_end_closes(prices: DataFrame) -> DataFrame:
    """Return the `snap_date` and `close` of each ticker's last trading day in every `month` it traded.

    Deduplication happens in the same aggregation, so a task shuffles at most one row per ticker and month.
    """
    return _get_last_close_per_month(filter_valid_rows(prices, "close"))


def get_month_end_rows(prices: DataFrame) -> DataFrame:
    """Return the last row with a valid close and the last row without one, per ticker and month.

    This subset yields the same latest dates and monthly returns as the full history.
    """
    return _get_last_close_per_month(
        prices.filter("snap_date IS NOT NULL"), isnull(finite_or_null("close"))
    ).drop("month")


def get_month_bounds(prices: DataFrame) -> DataFrame:
    """Return the `first_bar`, `last_bar` and number of `trading_days` per ticker and `month`.

    A bar is a struct of `snap_date`, `close` and `close_adj`, all from the same stored row.
    """
    bar_cols = ["snap_date", "close", "close_adj"]
    return (
        filter_valid_rows(prices, "close")
        .withColumn("close_adj", finite_or_null("close_adj"))
        .groupBy("ticker", month_start("snap_date").alias("month"))
        .agg(
            min_struct_by(bar_cols, bar_cols).alias("first_bar"),
            min_struct_by(
                bar_cols, ["-unix_date(snap_date)", "close", "close_adj"]
            ).alias("last_bar"),
            # Count distinct days with a day-of-month bitmask to avoid a second shuffle.
            expr(
                "bigint(bit_count(bit_or(shiftleft(1L, day(snap_date))))) AS trading_days"
            ),
        )
    )


def build_payout_schedules(payouts: DataFrame) -> DataFrame:
    """Collect each ticker's payouts into a `schedule` array sorted by date. Expects one row per ticker and day."""
    fields = ["snap_date", *(name for name in payouts.columns if name not in DAY_KEY)]
    return payouts.groupBy("ticker").agg(
        sort_array(collect_list(struct(*fields))).alias("schedule")
    )


def union_closes_and_dividends(closes: DataFrame, dividends: DataFrame) -> DataFrame:
    """Union cleaned closes with deduplicated dividends. Each row has either a `close` or an `amount`."""
    return repartition_by_key(
        closes.unionByName(get_daily_dividends(dividends), allowMissingColumns=True),
        "ticker",
    )


def running_mark() -> Column:
    """Return each close's mark (see `functions.returns`) in a union of closes and dividends, or null on other rows."""
    return when(
        isnotnull("close"),
        struct(
            "snap_date",
            "close",
            *cumulative_dividends(col("amount"), ticker_date_window()),
        ),
    )


def with_marks(closes: DataFrame, dividends: DataFrame) -> DataFrame:
    """Add each close's `mark`, a struct of its date, price and cumulative dividends."""
    return (
        union_closes_and_dividends(closes, dividends)
        .withColumn("mark", running_mark())
        .filter("close IS NOT NULL")
        .drop("amount")
    )


def _get_last_close_per_month(
    prices: DataFrame, *extra_group_cols: Column
) -> DataFrame:
    return (
        prices.groupBy(
            "ticker", month_start("snap_date").alias("month"), *extra_group_cols
        )
        .agg(expr("max(struct(snap_date, -close AS negated_close)) AS last"))
        .selectExpr("ticker", "month", "last.snap_date", "-last.negated_close AS close")
    )
