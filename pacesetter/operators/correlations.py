"""Pairwise return correlations within each basket. Rotating between highly correlated funds has no benefit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, size, struct

from pacesetter.functions.dates import month_number
from pacesetter.operators import series
from pacesetter.operators.baskets import members
from pacesetter.operators.market import correlation
from pacesetter.operators.skew import salted_join
from pacesetter.session import get_shuffle_partitions
from pacesetter.storage.scratch import materialize

MIN_COMMON_MONTHS = 12

# Each basket is split into blocks of this many tickers, and each pair of blocks is a unit of work.
BLOCK_TICKERS = 32

_PAIR_COLUMNS = ["ticker_a", "ticker_b"]


def compute_monthly_changes(month_end_closes: DataFrame) -> DataFrame:
    """Compute each ticker's month-over-month `growth` factor from positive month-end closes, by `month_number`."""
    previous = lag(struct("month_number", "close")).over(
        Window.partitionBy("ticker").orderBy("month_number")
    )
    return (
        month_end_closes.filter("close > 0")
        .withColumn("month_number", month_number("month"))
        .withColumn("before", previous)
        .filter("before.month_number = month_number - 1")
        .selectExpr("ticker", "month_number", "close / before.close AS growth")
    )


def basket_correlations(baskets: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the correlation of monthly returns for each pair of funds in a basket with at least a year of overlap.

    The result has one row per pair, so large baskets are partitioned by block pair to avoid skew. Each pair is computed
    once, regardless of how many baskets contain it, and each fund's returns are shuffled as a single array.
    """
    histories = (
        compute_monthly_changes(series.get_month_end_closes(prices))
        .groupBy("ticker")
        .agg(
            expr("min(month_number) AS first_month"),
            expr("max(month_number) AS last_month"),
            expr(
                "map_from_entries(collect_list(struct(month_number, growth - 1))) AS by_month"
            ),
        )
        .filter(size("by_month") >= MIN_COMMON_MONTHS)
        .selectExpr(
            "ticker",
            "first_month",
            "transform(sequence(first_month, last_month), month -> by_month[month]) AS changes",
        )
    )
    histories = materialize(histories, "histories")
    pairs = materialize(
        _build_ticker_pairs(
            salted_join(members(baskets), histories, ["ticker"], "left_semi")
        ),
        "pairs",
    )
    pair_histories = pairs.select(_PAIR_COLUMNS).distinct()
    for side in "ab":
        side_histories = histories.selectExpr(
            f"ticker AS ticker_{side}", f"struct(first_month, changes) AS {side}"
        )
        pair_histories = salted_join(
            pair_histories, side_histories, [f"ticker_{side}"], keys_from=pairs
        )
    correlations = (
        pair_histories.selectExpr("*", "posexplode(a.changes) AS (position, change_a)")
        .withColumn(
            "change_b", expr("get(b.changes, a.first_month + position - b.first_month)")
        )
        .filter("change_a IS NOT NULL AND change_b IS NOT NULL")
        .groupBy(_PAIR_COLUMNS)
        .agg(
            expr("count(*) AS months"),
            correlation("change_a", "change_b").alias("correlation"),
        )
        .filter(col("months") >= MIN_COMMON_MONTHS)
    )
    return salted_join(pairs, correlations, _PAIR_COLUMNS).select(
        "basket_id", *_PAIR_COLUMNS, "months", "correlation"
    )


def _build_ticker_pairs(listed: DataFrame) -> DataFrame:
    """Build all ticker pairs within each basket, each in code-point order. Each block pair is generated once."""
    blocks = listed.withColumn("block", expr(f"ordinal DIV {BLOCK_TICKERS}"))
    blocks = blocks.withColumn(
        "last_block", F.max("block").over(Window.partitionBy("basket_id"))
    )
    fund = "struct(ordinal, ticker)"
    join_keys = ["basket_id", "earlier", "later"]
    left = blocks.selectExpr(
        "basket_id",
        "block earlier",
        "explode(sequence(block, last_block)) later",
        f"{fund} a",
    )
    right = blocks.selectExpr(
        "basket_id", "explode(sequence(0, block)) earlier", "block later", f"{fund} b"
    )
    # The join's output is much larger than its input, so the input must not be coalesced into a few partitions.
    return (
        left.repartition(get_shuffle_partitions(listed.sparkSession), *join_keys)
        .join(right, join_keys)
        .filter("a.ordinal < b.ordinal")
        .selectExpr(
            "basket_id",
            "least(a.ticker, b.ticker) AS ticker_a",
            "greatest(a.ticker, b.ticker) AS ticker_b",
        )
    )
