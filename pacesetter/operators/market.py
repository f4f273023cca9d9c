"""Market-wide return statistics. Each month contains every ticker, so these avoid sorting a month in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    percentile_approx,
    rank,
    row_number,
    when,
)

from pacesetter.operators.skew import salted_join
from pacesetter.session import get_shuffle_partitions
from pacesetter.storage.scratch import materialize

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}

# The relative rank error of the approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def get_top_returns(returns: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top N returns per report month, among funds that traded in the preceding month.

    Spark optimizes the rank filter into a limit that each task applies before the shuffle.
    """
    rank_window = Window.partitionBy("report_month").orderBy(
        desc("return_pct"), "ticker"
    )
    return (
        returns.filter(
            "return_pct IS NOT NULL AND end_date >= add_months(report_month, -1)"
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .selectExpr("report_month", "bigint(rank) AS rank", "ticker", "return_pct")
    )


def compute_return_quantiles(returns: DataFrame) -> DataFrame:
    """Compute the count and approximate `QUANTILES` of each month's returns, using a mergeable sketch."""
    approx_quantiles = percentile_approx(
        "return_pct", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        returns.filter("return_pct IS NOT NULL")
        .groupBy("report_month")
        .agg(expr("count(*) AS tickers"), approx_quantiles.alias("found"))
        .selectExpr(
            "report_month",
            "tickers",
            *(f"found[{index}] AS {name}" for index, name in enumerate(QUANTILES)),
        )
    )


def correlation(x_col: str, y_col: str) -> Column:
    """Build a Pearson correlation aggregate for two non-null columns. The result is null if either is constant."""
    return expr(
        f"""IF(min({x_col}) < max({x_col}) AND min({y_col}) < max({y_col}),
               try_divide(covar_pop({x_col}, {y_col}), stddev_pop({x_col}) * stddev_pop({y_col})), NULL)"""
    )


def compute_momentum_correlations(returns_with_outcome: DataFrame) -> DataFrame:
    """Compute the monthly Spearman correlation between trailing return and forward price change.

    Months with fewer than three funds are excluded.
    """
    metric_cols = ["return_pct", "forward_change"]
    pairs = materialize(
        returns_with_outcome.select("ticker", "report_month", *metric_cols).dropna(),
        "momentum",
    )
    num_buckets = get_shuffle_partitions(pairs.sparkSession)
    all_edges = pairs.approxQuantile(
        metric_cols, [i / num_buckets for i in range(num_buckets)], 0.25 / num_buckets
    )
    ranked = pairs
    for metric_col, edges in zip(metric_cols, all_edges):
        ranked = _with_mean_rank(ranked, pairs, metric_col, edges)
    rank_correlation = correlation(
        *(f"{metric_col}_rank" for metric_col in metric_cols)
    )
    return (
        ranked.groupBy("report_month")
        .agg(expr("count(*) AS tickers"), rank_correlation.alias("rank_correlation"))
        .filter("tickers >= 3")
    )


def _with_mean_rank(
    df: DataFrame, base_df: DataFrame, metric_col: str, edges: Sequence[float]
) -> DataFrame:
    """Add `<metric_col>_rank`, the exact rank within the month, assigning ties their average rank.

    Values are bucketed by quantile, and a rank is the row count of all lower buckets plus the rank within the bucket.
    A value shared by many funds is itself a quantile edge. It gets a dedicated bucket, which needs no sorting and stays
    spread across partitions. `base_df` is a cheaper source of the same rows as `df`, used for the bucket counts.
    """
    bucket_key = ["report_month", "interval_number", "on_edge"]
    bucketed = _with_quantile_bucket(base_df, metric_col, edges)
    cumulative_window = Window.partitionBy("report_month").orderBy(
        "interval_number", desc("on_edge")
    )
    bucket_counts = (
        bucketed.groupBy(bucket_key)
        .agg(expr("count(*) AS slot_rows"))
        .withColumn(
            "below", F.sum("slot_rows").over(cumulative_window) - col("slot_rows")
        )
    )
    on_edge = col("on_edge")
    bucket_window = Window.partitionBy(
        *bucket_key, when(on_edge, col("ticker"))
    ).orderBy(metric_col)
    min_plus_max_rank = when(on_edge, 1 + col("slot_rows")).otherwise(
        rank().over(bucket_window) + count("*").over(bucket_window)
    )
    return (
        salted_join(
            _with_quantile_bucket(df, metric_col, edges),
            bucket_counts,
            bucket_key,
            keys_from=bucketed,
        )
        .withColumn(f"{metric_col}_rank", col("below") + min_plus_max_rank / 2)
        .select(*df.columns, f"{metric_col}_rank")
    )


def _with_quantile_bucket(
    df: DataFrame, metric_col: str, edges: Sequence[float]
) -> DataFrame:
    """Add the bucket columns: the value's `interval_number`, and `on_edge`, true if it equals the lower edge."""
    inner_edges = sorted({0.0, *filter(math.isfinite, edges)})
    bucketizer = Bucketizer(
        splits=[-math.inf, *inner_edges, math.inf],
        inputCol=metric_col,
        outputCol="interval_number",
    )
    on_edge = expr(
        f"{metric_col} IN ({', '.join(f'{edge!r}D' for edge in inner_edges)})"
    )
    return bucketizer.transform(df).withColumn("on_edge", on_edge)
