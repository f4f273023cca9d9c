"""Detect unrecorded unit splits in prices and back-adjust the history.

A split's `factor` is the new price divided by the old: 0.5 for a 2-for-1 split, 4 for a 1-for-4 reverse split.
All ratios are compared in log space.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    first,
    isnull,
    lag,
    last,
    lead,
    lit,
    log,
    log1p,
    trunc,
    when,
)

from pacesetter import schemas
from pacesetter.functions.dates import month_number
from pacesetter.functions.returns import sum_dividends_between
from pacesetter.operators import series
from pacesetter.operators.skew import salted_join
from pacesetter.operators.study import (
    MONTH_KEY,
    first_value_in_lookback,
    deduplicate_published_returns,
)
from pacesetter.storage.scratch import materialize

CONFIRMED, CANDIDATE = "published", "unconfirmed"

# A larger move between closes counts as a step in the price level. The smallest detectable split is 11-for-10.
LOG_STEP_THRESHOLD = math.log(1.08)

# Allowed deviation of a step from its factor, and an extra allowance scaled by sqrt(days between its two closes).
TOLERANCE, DAILY_MOVE = 0.03, 0.02

# A ticker's first close is a proxy for the previous month-end if it falls on or before this day of the month.
START_SLACK_DAYS = 7

# A split ratio is a multiple of one of these fractions. Coarser fractions are considered more likely.
_FRACTION_GRANULARITIES = [
    (100, 1),
    (10, 1),
    (5, 1),
    *((1, denominator) for denominator in range(1, 11)),
]
_GRAIN_ODDS, _RATIO_NOISE = 3, 0.01


def find_splits(
    prices_df: DataFrame, dividends_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Return confirmed and candidate splits in the stored prices, distinguished by the `evidence` column.

    A split appears anywhere in a history as a persistent price step by a simple fraction that no dividend explains.
    Prices alone can't distinguish it from a crash, but an issuer's published return reflects crashes and not splits.
    A step is `CONFIRMED` if most published annual returns spanning it differ from the computed returns by that step.
    Those returns then determine its factor. A step with no usable published return is only a `CANDIDATE`.
    """
    levels_df = materialize(
        _find_steps_and_month_ends(prices_df, dividends_df), "levels"
    )
    steps_df = levels_df.filter(f"abs(step) > {LOG_STEP_THRESHOLD}").selectExpr(
        "ticker", "snap_date AS split_date", "step", "gap_days"
    )
    return (
        steps_df.join(
            _score_split_candidates(
                steps_df, _compute_annual_residuals(levels_df, published_df)
            ),
            ["ticker", "split_date"],
            "left",
        )
        .filter("support IS NULL OR support > 0.5")
        .withColumn("estimate", coalesce("implied", "step"))
        .withColumn("factor", _nearest_simple_fraction("estimate"))
        .filter(f"abs(estimate - ln(factor)) <= {TOLERANCE} AND factor <> 1")
        .withColumn("observed_ratio", exp("step"))
        .withColumn("evidence", when(isnull("support"), CANDIDATE).otherwise(CONFIRMED))
        .selectExpr(*schemas.UNIT_SPLITS.names)
    )


def filter_confirmed_splits(splits_df: DataFrame) -> DataFrame:
    """Filter the output of `find_splits` to confirmed splits, which are safe to adjust for."""
    return splits_df.filter(col("evidence") == CONFIRMED)


def adjust_for_splits(df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Return all price or dividend rows, with pre-split prices, volumes and amounts converted to current units."""
    adjusted_cols = {
        name: col(name) * col("scale") for name in (*schemas.PRICE_COLUMNS, "amount")
    }
    adjusted_cols["volume"] = expr(
        "IF(scale = 1, volume, try_cast(rint(volume / scale) AS BIGINT))"
    )
    return _with_cumulative_split_factor(df, splits_df).select(
        *(adjusted_cols.get(name, col(name)).alias(name) for name in df.columns)
    )


def _find_steps_and_month_ends(
    prices_df: DataFrame, dividends_df: DataFrame
) -> DataFrame:
    """Return the log total return index (`worth`) at each first close, month-end close and close after a `step`.

    Bad ticks are dropped first: a close must be within the step threshold of at least two of its six neighbours. Each
    series is padded with its first and last close, so that steps at either end can still be detected.
    """
    date_window = series.ticker_date_window()
    close = col("close")
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    edge_closes = {-1: first(close).over(full_window), 1: last(close).over(full_window)}
    neighbours = (
        coalesce(lead(close, direction * n).over(date_window), edge)
        for direction, edge in edge_closes.items()
        for n in (1, 2, 3)
    )
    similar_count = sum(
        (F.abs(log(neighbour) - log(close)) <= LOG_STEP_THRESHOLD).cast("int")
        for neighbour in neighbours
    )
    marked_df = series.with_marks(
        series.get_daily_closes(prices_df.filter("close > 0")),
        dividends_df.filter("amount > 0"),
    )
    return (
        marked_df.withColumn("alike", similar_count)
        .filter("alike >= 2")
        .withColumns(
            {
                "before": lag("mark").over(date_window),
                "next_date": lead("snap_date").over(date_window),
            }
        )
        .withColumn(
            "reinvested",
            coalesce(
                log1p(sum_dividends_between(col("before"), col("mark")) / close), lit(0)
            ),
        )
        .withColumn("worth", log(close) + F.sum("reinvested").over(date_window))
        .withColumn("step", expr("ln(close) + reinvested - ln(before.close)"))
        .filter(
            f"before IS NULL OR abs(step) > {LOG_STEP_THRESHOLD} OR (next_date <= last_day(snap_date)) IS NOT TRUE"
        )
        .selectExpr(
            "ticker",
            "snap_date",
            "worth",
            "step",
            "datediff(snap_date, before.snap_date) AS gap_days",
        )
    )


def _compute_annual_residuals(
    levels_df: DataFrame, published_df: DataFrame
) -> DataFrame:
    """Return each published year's `start`, `end` and residual (`misfit`): computed minus published log return."""
    proxy_month_ends_df = levels_df.filter(
        f"step IS NULL AND day(snap_date) <= {START_SLACK_DAYS}"
    )
    return (
        levels_df.withColumn("month", trunc("snap_date", "month"))
        .unionByName(
            proxy_month_ends_df.withColumn(
                "month", expr("add_months(trunc(snap_date, 'month'), -1)")
            )
        )
        .groupBy(MONTH_KEY)
        .agg(expr("max(struct(snap_date, worth)) AS end"))
        .withColumn("month_number", month_number("month"))
        .withColumn("start", first_value_in_lookback("end", 12, 12))
        .join(deduplicate_published_returns(published_df), MONTH_KEY)
        .selectExpr(
            *MONTH_KEY,
            "start",
            "end",
            "end.worth - start.worth - ln(1 + published_pct / 100) AS misfit",
        )
        .filter("misfit IS NOT NULL")
    )


def _score_split_candidates(steps_df: DataFrame, residuals_df: DataFrame) -> DataFrame:
    """Return each step's weighted share of votes for a split (`support`) and the size `implied` by those votes.

    A year's residual is the sum of its splits' log factors. Each year votes for the split/non-split classification of
    this step and its other steps that best fits the residual. It is excluded if none fits, e.g. when the published
    return is wrong. Years that span several steps get less weight.
    """
    year_window = Window.partitionBy(MONTH_KEY)
    hypotheses = ", ".join(
        f"struct(abs({residual} - IF({is_split}, step, 0)) AS error, {is_split} AS is_split, {residual} AS implied)"
        for is_split in ("false", "true")
        for residual in ("misfit", "misfit - (all_steps - step)")
    )
    year_aggs = {
        "steps": count("*"),
        "all_steps": F.sum("step"),
        "all_gaps": F.sum("gap_days"),
    }
    return (
        residuals_df.join(steps_df, "ticker")
        .filter("split_date > start.snap_date AND split_date <= end.snap_date")
        .withColumns({name: agg.over(year_window) for name, agg in year_aggs.items()})
        .withColumn("vote", expr(f"least({hypotheses})"))
        .filter(f"vote.error <= {TOLERANCE} + {DAILY_MOVE} * sqrt(all_gaps)")
        .withColumn(
            "fewest",
            F.min("steps").over(
                Window.partitionBy("ticker", "split_date", "vote.is_split")
            ),
        )
        .groupBy("ticker", "split_date")
        .agg(
            expr(
                "sum(int(vote.is_split) / steps / steps) / sum(1 / steps / steps) AS support"
            ),
            expr(
                "median(vote.implied) FILTER (WHERE vote.is_split AND steps = fewest) AS implied"
            ),
        )
    )


def _nearest_simple_fraction(log_ratio: str) -> Column:
    """Approximate a ratio with the fraction that best balances accuracy and simplicity."""
    ratio = f"exp(abs({log_ratio}))"

    def build_candidate(increment: int, denominator: int) -> str:
        numerator = (
            f"greatest(rint({ratio} * {denominator} / {increment}), 1) * {increment}"
        )
        cost = f"pow(ln({numerator} / {denominator} / {ratio}) / {_RATIO_NOISE}, 2) + {_GRAIN_ODDS * math.log(denominator / increment)}D"
        return f"struct({cost} AS cost, IF({log_ratio} > 0, {numerator} / {denominator}, {denominator} / ({numerator})) AS factor)"

    return expr(
        f"least({', '.join(build_candidate(*granularity) for granularity in _FRACTION_GRANULARITIES)}).factor"
    )


def _with_cumulative_split_factor(df: DataFrame, splits_df: DataFrame) -> DataFrame:
    """Add `scale`, the product of the factors of all later splits. It is 1 for undated rows."""
    ticker_splits_df = splits_df.groupBy("ticker").agg(
        expr("sort_array(collect_list(struct(split_date, factor))) AS splits")
    )
    scale_expr = "aggregate(splits, 1D, (scale, split) -> IF(snap_date < split.split_date, scale * split.factor, scale))"
    return salted_join(df, ticker_splits_df, ["ticker"], "left").withColumn(
        "scale", expr(f"coalesce({scale_expr}, 1D)")
    )
