"""Basket configurations as rows: which tickers are tracked, in what order, and under which names.

A basket is a single input row, so what is gathered per basket is bounded by the size of that row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, greatest

from pacesetter.functions.text import true_condition_names
from pacesetter.functions.tickers import extract_symbol
from pacesetter.operators import series
from pacesetter.operators.skew import salted_join

STALE_AFTER_DAYS = 7


def members(baskets: DataFrame) -> DataFrame:
    """Each basket's distinct tickers, with an `ordinal` that keeps their order. Needs no shuffle."""
    return baskets.selectExpr(
        "basket_id", "posexplode(array_distinct(tickers)) AS (ordinal, ticker)"
    ).filter("ticker IS NOT NULL")


def get_tracked_tickers(baskets: DataFrame) -> DataFrame:
    """Every ticker that some basket lists, with the number of `baskets` that do."""
    return members(baskets).groupBy("ticker").agg(expr("count(*) AS baskets"))


def build_universe(baskets: DataFrame) -> DataFrame:
    """Each basket's distinct tickers with all that its configuration says about them.

    `ordinal` is the ticker's first position in the list and `listings` the number of its positions. `described` says
    whether the mapping names its `symbol`. If it does so twice, the later `description` holds.
    """
    listed = (
        baskets.selectExpr("basket_id", "posexplode(tickers) AS (position, ticker)")
        .filter("ticker IS NOT NULL")
        .groupBy("basket_id", "ticker")
        .agg(expr("bigint(min(position)) AS ordinal"), expr("count(*) AS listings"))
        .withColumn("symbol", extract_symbol("ticker"))
    )
    names = (
        baskets.selectExpr("basket_id", "posexplode(mapping) AS (position, entry)")
        .groupBy("basket_id", "entry.symbol")
        .agg(expr("max_by(entry, position) AS entry"))
    )
    return listed.join(names, ["basket_id", "symbol"], "left").selectExpr(
        "basket_id",
        "ticker",
        "ordinal",
        "symbol",
        "entry IS NOT NULL AS described",
        "entry.description",
        "listings",
    )


def find_readiness_problems(baskets: DataFrame, prices: DataFrame) -> DataFrame:
    """One row for each `problem` by which a listed ticker would delay a report, miss it or be ambiguous in it."""
    coverage = (
        series.filter_valid_rows(prices, "close")
        .groupBy("ticker")
        .agg(expr("min(snap_date) AS first_date"), expr("max(snap_date) AS last_date"))
    )
    problems = {
        "no_prices": "last_date IS NULL",
        "short_history": "first_date >= add_months(trunc(newest_date, 'month'), -12)",
        "stale": f"datediff(newest_date, last_date) > {STALE_AFTER_DAYS}",
        "undescribed": "NOT described",
        "shared_symbol": "symbol_users > 1",
        "repeated": "listings > 1",
    }
    # Using both dates keeps this the same aggregate as the one that is joined, so the prices are read once.
    newest_date = coverage.agg(F.max(greatest("first_date", "last_date"))).scalar()
    of_tickers = (
        salted_join(build_universe(baskets), coverage, ["ticker"], "left")
        .withColumn(
            "symbol_users", count("*").over(Window.partitionBy("basket_id", "symbol"))
        )
        .withColumn("newest_date", newest_date)
        .select(
            "basket_id",
            "ticker",
            explode(true_condition_names(problems)).alias("problem"),
        )
    )
    empty = baskets.filter(
        "tickers IS NULL OR forall(tickers, ticker -> ticker IS NULL)"
    )
    return of_tickers.unionByName(
        empty.selectExpr("basket_id", "'' AS ticker", "'empty_basket' AS problem")
    )
