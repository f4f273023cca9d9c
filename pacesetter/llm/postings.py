"""Generate candidate pairs from posting lists, skipping pairs already known to be in the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from pacesetter.operators.skew import salted_join
from pacesetter.storage.scratch import materialize


def generate_candidate_pairs(postings: DataFrame) -> DataFrame:
    """Return posting structs (`one`, `other`) with the same `list` and different `side`, where `one.indexed` is true.

    A side is a set of members that need no comparison with each other, such as an existing cluster. The largest
    side of a list is never self-joined, so a million near-duplicates plus one unrelated member yield a million
    pairs, and near-duplicates alone yield none. Long lists are salted across tasks, and only postings outside the
    largest side are replicated to each task.
    """
    side_counts = postings.groupBy("list", "side").count().groupBy("list")
    largest_sides = side_counts.agg(
        expr("max(struct(count, side)).side AS leading_side"), expr("count(*) AS sides")
    )
    multi_side_postings = salted_join(
        postings, largest_sides.filter("sides > 1").drop("sides"), ["list"]
    )
    posting = struct(*postings.columns).alias("posting")
    multi_side_postings = materialize(
        multi_side_postings.select(
            "list", expr("side = leading_side AS leads"), posting
        ),
        "contested",
    )

    def select_postings(alias: str, condition: str) -> DataFrame:
        return multi_side_postings.filter(condition).selectExpr(
            "list", f"posting AS {alias}"
        )

    largest_side_pairs = salted_join(
        select_postings("one", "leads AND posting.indexed"),
        select_postings("other", "NOT leads"),
        ["list"],
    )
    smaller_side_pairs = salted_join(
        select_postings("other", "true"),
        select_postings("one", "NOT leads AND posting.indexed"),
        ["list"],
    )
    return (
        largest_side_pairs.unionByName(smaller_side_pairs)
        .filter("one.side <> other.side")
        .select("one", "other")
    )
