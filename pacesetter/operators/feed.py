"""Extract price and dividend rows from the quote provider's feed, and analyze how it changes between fetches."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from pacesetter import schemas
from pacesetter.functions.dates import ntz_to_date, month_start, timestamp_ntz_literal
from pacesetter.functions.numbers import from_micros, is_finite, round_cents, to_micros
from pacesetter.operators.series import filter_valid_rows
from pacesetter.operators.skew import (
    first_per_key,
    latest,
    salted_join,
    with_previous_value,
)
from pacesetter.operators.watermarks import OVERLAP_DAYS
from pacesetter.schemas import DAY_KEY
from pacesetter.storage.scratch import materialize

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_SKETCH_BITS = 14


def fetched_before(cutoff: dt.datetime) -> Column:
    """Return a predicate that matches feed rows fetched before `cutoff`."""
    return col("fetched_at") < timestamp_ntz_literal(cutoff)


def price_rows(feed: DataFrame) -> DataFrame:
    """Convert each feed row to a price row rounded to cents, keeping its fetch time."""
    rounded = feed.withColumns(
        {name: round_cents(name) for name in schemas.PRICE_COLUMNS}
    )
    return rounded.selectExpr(*schemas.STAGED_PRICES.names)


def dividend_rows(feed: DataFrame) -> DataFrame:
    """Extract positive dividends with their fetch time. Amounts are rounded to cents after filtering, so may be 0."""
    dividends = feed.filter("dividend > 0 AND NOT isnan(dividend)").withColumn(
        "amount", round_cents("dividend")
    )
    return dividends.selectExpr(*schemas.STAGED_DIVIDENDS.names)


def get_latest_bars(feed: DataFrame) -> DataFrame:
    """Return the latest valid version of each bar as a price row rounded to cents."""
    order = [
        latest("fetched_at"),
        "close",
        "close_adj",
        "volume",
        "open",
        "high",
        "low",
    ]
    return price_rows(
        first_per_key(filter_valid_rows(feed.drop("dividend"), "close"), DAY_KEY, order)
    ).drop("fetched_at")


def get_latest_day_versions(feed: DataFrame) -> DataFrame:
    """Return the close and dividend from each bar's latest valid fetch. The input may include previous results."""
    valid_rows = filter_valid_rows(feed, "close").selectExpr(
        *schemas.DAY_VERSIONS.names
    )
    return first_per_key(
        valid_rows, DAY_KEY, [latest("fetched_at"), "close", "dividend"]
    )


def aggregate_monthly_bars(day_versions: DataFrame) -> DataFrame:
    """Aggregate daily bars into each ticker's first close, last close and total dividends per month."""
    dividend = when(
        is_finite("dividend") & (col("dividend") > 0), col("dividend")
    ).otherwise(0.0)
    return day_versions.groupBy("ticker", month_start("snap_date").alias("month")).agg(
        expr("count(*) AS trading_days"),
        expr("min(snap_date) AS first_date"),
        expr("max(snap_date) AS last_date"),
        expr("min_by(close, snap_date) AS first_close"),
        expr("max_by(close, snap_date) AS last_close"),
        from_micros(F.sum(to_micros(dividend))).alias("dividends"),
    )


def find_restatements(feed: DataFrame) -> DataFrame:
    """Find bars whose close changed between fetches, with revision count, first and last close, and last revision time.

    Few bars have more than one distinct close, so an aggregation finds those first and only their fetches are sorted.
    """
    closes = filter_valid_rows(feed, "close").select(*DAY_KEY, "fetched_at", "close")
    changed_bars = (
        closes.groupBy(DAY_KEY)
        .agg(expr("min(close) < max(close) AS varies"))
        .filter("varies")
    )
    fetches = (
        salted_join(closes, materialize(changed_bars, "bars"), DAY_KEY, "left_semi")
        .groupBy(*DAY_KEY, "fetched_at")
        .agg(expr("min(close) AS close"))
    )
    return (
        with_previous_value(fetches, DAY_KEY, "fetched_at", "close")
        .groupBy(DAY_KEY)
        .agg(
            expr("count(*) AS fetches"),
            expr("count_if(close <> previous) AS revisions"),
            expr("min_by(close, fetched_at) AS first_close"),
            expr("max_by(close, fetched_at) AS last_close"),
            expr("max(fetched_at) FILTER (WHERE close <> previous) AS settled_at"),
        )
        .filter("revisions > 0")
    )


def find_late_bars(feed: DataFrame) -> DataFrame:
    """Find late-arriving bars and how many days they were behind their ticker's high-water mark (`frontier`)."""
    # Bars within a fetch are sorted by date, so only an earlier fetch can push the running maximum past a bar's date.
    arrival_window = Window.partitionBy("ticker").orderBy(
        "first_fetched_at", "snap_date"
    )
    return (
        feed.groupBy(DAY_KEY)
        .agg(expr("min(fetched_at) AS first_fetched_at"))
        .withColumn("frontier", F.max("snap_date").over(arrival_window))
        .filter("frontier > snap_date")
        .withColumn("days_behind", expr("bigint(datediff(frontier, snap_date))"))
        .withColumn("beyond_overlap", col("days_behind") > OVERLAP_DAYS)
    )


def estimate_weekly_overlap(feed: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct ticker and bar counts for each week, starting on Monday."""

    def approx_distinct(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return feed.groupBy(
        trunc(ntz_to_date("fetched_at"), "week").alias("week_start")
    ).agg(
        expr("count(*) AS feed_rows"),
        approx_distinct("ticker").alias("tickers"),
        approx_distinct(*DAY_KEY).alias("bars"),
    )


def find_frequent_tickers(feed: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all tickers with at least `min_share` of the rows, and none below half that, using a frequent-items sketch.

    The sketch's error is a few percent of `min_share`, so a threshold midway between the bounds meets both guarantees.
    """
    num_candidates = math.ceil(2 / min_share)
    return (
        feed.selectExpr(
            f"approx_top_k(ticker, {num_candidates}, {50 * num_candidates}) AS top",
            "count(*) AS total_rows",
        )
        .selectExpr("inline(top) AS (ticker, estimated_rows)", "total_rows")
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total_rows"))
    )
