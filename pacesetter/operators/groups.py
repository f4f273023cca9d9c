"""Group baskets that are connected by shared tickers.

The groups are the connected components of a graph, found by alternating the large-star and small-star steps of Kiveris
et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with the logarithm of a
component's size, regardless of its diameter, and the number of edges never increases. Each edge points from a `child`
to a `parent` with a smaller id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from pacesetter.operators.baskets import members
from pacesetter.operators.skew import salted_join
from pacesetter.storage.scratch import materialize


def refresh_groups(baskets: DataFrame) -> DataFrame:
    """Return each basket's `group_id` (the smallest basket id in its group) and the group's basket and ticker counts."""
    basket_tickers = members(baskets)
    # Connecting a ticker's baskets to the one with the smallest id gives the same components as connecting all pairs.
    owners = basket_tickers.groupBy("ticker").agg(expr("min(basket_id) AS owner"))
    edges = salted_join(basket_tickers, owners, ["ticker"]).selectExpr(
        "basket_id AS child", "owner AS parent"
    )
    ticker_counts = owners.groupBy(col("owner").alias("basket_id")).agg(
        expr("count(*) AS owned")
    )
    grouped = (
        baskets.join(
            find_component_roots(edges).withColumnRenamed("child", "basket_id"),
            "basket_id",
            "left",
        )
        .join(ticker_counts, "basket_id", "left")
        .selectExpr(
            "basket_id",
            "coalesce(parent, basket_id) AS group_id",
            "coalesce(owned, 0) AS owned",
        )
    )
    sizes = grouped.groupBy("group_id").agg(
        expr("count(*) AS group_baskets"), expr("sum(owned) AS group_tickers")
    )
    return salted_join(grouped, sizes, ["group_id"]).select(
        "basket_id", "group_id", "group_baskets", "group_tickers"
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    edges = materialize(_clean_edges(edges), "links")
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "links")
    return edges


def _with_min_parent(edges: DataFrame, of: str) -> DataFrame:
    min_parents = edges.groupBy(col("child").alias(of)).agg(
        expr("min(parent) AS lowest")
    )
    return salted_join(edges, min_parents, [of], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each child to its parent's smallest parent, if there is one."""
    return _clean_edges(
        _with_min_parent(edges, of="parent").selectExpr(
            "child", "coalesce(lowest, parent) AS parent"
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each child's smallest parent, and reconnect its other parents to that node."""
    joined = _with_min_parent(edges, of="child")
    return _clean_edges(
        joined.selectExpr(
            "IF(parent = lowest, child, parent) AS child", "lowest AS parent"
        )
    )


def _clean_edges(edges: DataFrame) -> DataFrame:
    return edges.filter("child <> parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every child has exactly one parent and no children."""
    endpoints = edges.selectExpr("stack(2, child, 1, parent, 0) AS (node, is_child)")
    node_stats = endpoints.groupBy("node").agg(
        expr("max(is_child) AS is_child"), expr("count(*) AS links")
    )
    return node_stats.filter("is_child = 1 AND links > 1").isEmpty()
