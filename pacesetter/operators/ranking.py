"""Rank the tickers in each basket, select the leader, and evaluate that signal over time.

These functions operate on *entries*: a basket's tickers, with their `ordinal`, joined to their returns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    lag,
    last,
    lit,
    product,
    row_number,
    struct,
    when,
)

from pacesetter.functions.numbers import round_scaled
from pacesetter.operators.returns import YEAR_MONTHS
from pacesetter.operators.skew import salted_join
from pacesetter.schemas import REPORT_KEY

REPORTED_DECIMALS = 2


def entries(
    basket_tickers: DataFrame, returns: DataFrame, score_col: str = "return_pct"
) -> DataFrame:
    """Join basket tickers, from `members` or `build_universe`, to all of their rankable returns."""
    return salted_join(
        basket_tickers, returns.filter(_is_rankable(score_col)), ["ticker"]
    )


def leading(score_col: str, *extra_cols: str) -> Column:
    """Build an aggregate that selects the entry with the highest unrounded score, breaking ties by lowest `ordinal`.

    The result is a struct of the ticker as `leader`, the score and `extra_cols`, or null if no entry has a score.
    """
    fields = ", ".join(["ticker AS leader", score_col, *extra_cols])
    return expr(
        f"max_by(struct({fields}), IF({_is_rankable(score_col)}, struct({score_col}, -ordinal), NULL))"
    )


def leaders(entries_df: DataFrame, key_cols: Sequence[str] = REPORT_KEY) -> DataFrame:
    """Return the `leader`, its `return_pct` and the number of `contenders` for each basket and month."""
    return (
        entries_df.groupBy(*key_cols)
        .agg(leading("return_pct").alias("best"), expr("count(*) AS contenders"))
        .selectExpr(*key_cols, "best.*", "contenders")
    )


def build_leaderboard(entries_df: DataFrame) -> DataFrame:
    """Rank the `described` entries by descending `rounded_pct`, breaking ties by `ordinal`.

    The leader is selected from all entries, described or not, before rounding, so it may not have rank 1.
    """
    rank_window = Window.partitionBy(REPORT_KEY).orderBy(desc("rounded_pct"), "ordinal")
    return (
        entries_df.filter("described")
        .withColumn("rounded_pct", round_scaled(col("return_pct"), REPORTED_DECIMALS))
        .withColumn("rank", row_number().over(rank_window).cast("bigint"))
        .selectExpr(
            *REPORT_KEY, "ticker", "symbol", "description", "rounded_pct", "rank"
        )
    )


def find_leader_streaks(leaders_df: DataFrame) -> DataFrame:
    """Find streaks of consecutive months with the same leader, along with each streak's `previous_leader`."""
    basket_window = Window.partitionBy("basket_id").orderBy("report_month")
    is_streak_start = "(before.leader = leader AND add_months(before.report_month, 1) = report_month) IS NOT TRUE"
    return (
        leaders_df.withColumn(
            "before", lag(struct("leader", "report_month")).over(basket_window)
        )
        .withColumn("spell", expr(f"count_if({is_streak_start})").over(basket_window))
        .groupBy("basket_id", "spell", "leader")
        .agg(
            expr("min(report_month) AS first_month"),
            expr("max(report_month) AS last_month"),
            expr("count(*) AS months"),
            expr("min_by(before.leader, report_month) AS previous_leader"),
        )
        .selectExpr(
            "basket_id",
            "first_month",
            "last_month",
            "leader",
            "months",
            "previous_leader",
        )
    )


def find_lookback_leaders(entries_df: DataFrame) -> DataFrame:
    """Find the leader for each `lookback_months` value and flag whether it matches the 12-month leader."""
    report_window = Window.partitionBy(REPORT_KEY)
    yearly_leader = expr(
        f"max(IF(lookback_months = {YEAR_MONTHS}, leader, NULL))"
    ).over(report_window)
    return (
        leaders(entries_df, [*REPORT_KEY, "lookback_months"])
        .drop("contenders")
        .withColumn("same_as_12", col("leader") == yearly_leader)
    )


def compute_leader_outcomes(
    basket_tickers: DataFrame, returns_with_outcome: DataFrame
) -> DataFrame:
    """Compare each leader's one-month forward return with the basket mean, and rank it within the basket."""
    leader_entry = leading("return_pct", "forward_pct").over(
        Window.partitionBy(REPORT_KEY)
    )
    return (
        salted_join(basket_tickers, returns_with_outcome, ["ticker"])
        .withColumn("best", leader_entry)
        .filter("best IS NOT NULL")
        .groupBy(*REPORT_KEY, "best.leader")
        .agg(
            expr("max(best.forward_pct) AS leader_pct"),
            expr("avg(forward_pct) AS basket_pct"),
            expr("count(forward_pct) AS peers"),
            expr("1 + sum(int(forward_pct > best.forward_pct)) AS leader_place"),
        )
    )


def backtest(basket_tickers: DataFrame, returns_with_outcome: DataFrame) -> DataFrame:
    """Backtest leader rotation against buy-and-hold, ignoring transaction costs.

    Tracks the month-end value of an initial investment of 1, from a basket's first month with a leader through its
    last. `rotation_value` switches its `holding` to each month's leader and keeps the position in months without one.
    `hold_value` is equally weighted across the funds that had a return in the first month and is never rebalanced.
    """
    basket_window = Window.partitionBy("basket_id")
    running_window = basket_window.orderBy("report_month")
    ticker_window = Window.partitionBy("basket_id", "ticker").orderBy("report_month")
    rankable_month = when(expr(_is_rankable("return_pct")), col("report_month"))
    is_initial_holding = F.max(rankable_month == col("first_month")).over(ticker_window)
    return (
        salted_join(basket_tickers, returns_with_outcome, ["ticker"])
        .withColumns(
            {
                "first_month": F.min(rankable_month).over(basket_window),
                "last_month": F.max(rankable_month).over(basket_window),
            }
        )
        .filter("report_month BETWEEN first_month AND last_month")
        .withColumn(
            "held_value",
            when(is_initial_holding, product("growth").over(ticker_window)),
        )
        .withColumn("best", leading("return_pct").over(Window.partitionBy(REPORT_KEY)))
        .withColumn(
            "holding", last("best.leader", ignorenulls=True).over(running_window)
        )
        .groupBy(*REPORT_KEY, "holding")
        .agg(
            expr("max(IF(ticker = holding, growth, NULL)) AS growth"),
            expr("avg(held_value) AS hold_value"),
        )
        .withColumns(
            {
                "rotation_value": product("growth").over(running_window),
                "before": lag("holding").over(running_window),
            }
        )
        .withColumn(
            "peak_value",
            greatest(F.max("rotation_value").over(running_window), lit(1.0)),
        )
        .withColumn(
            "switches", expr("count_if(holding <> before)").over(running_window)
        )
        .select(
            *REPORT_KEY,
            "holding",
            "rotation_value",
            "hold_value",
            "peak_value",
            "switches",
        )
    )


def compare_leaders(entries_df: DataFrame) -> DataFrame:
    """Compare the leader by computed `return_pct` with the leader by `quoted_pct`, among entries that have both.

    `shortfall_pct` is the quoted leader's `quoted_pct` minus the computed leader's.
    """
    return (
        entries_df.groupBy(REPORT_KEY)
        .agg(
            leading("return_pct", "quoted_pct").alias("computed"),
            leading("quoted_pct").alias("quoted"),
            expr("count(*) AS contenders"),
        )
        .selectExpr(
            *REPORT_KEY,
            "contenders",
            "computed.leader AS computed_leader",
            "quoted.leader AS quoted_leader",
            "computed.leader = quoted.leader AS agree",
            "quoted.quoted_pct - computed.quoted_pct AS shortfall_pct",
        )
    )


def _is_rankable(score_col: str) -> str:
    """Build a SQL predicate that excludes null and NaN scores, since Spark sorts NaN above every number."""
    return f"{score_col} <= double('inf')"
