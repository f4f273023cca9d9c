"""Skew-tolerant joins, deduplication and lag operations.

A popular fund is listed in many baskets, fetched for each of them and queried most often, so its ticker is a hot key
in nearly every table. The rest of the library partitions by ticker only after reducing to one row per day, which
bounds the partition size. All earlier processing uses an aggregation or this module.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    floor,
    isnotnull,
    lag,
    last,
    when,
    xxhash64,
)

from pacesetter.functions.dates import epoch_seconds
from pacesetter.session import get_shuffle_partitions

# Target number of rows per salt bucket of a hot key.
ROWS_PER_SALT = 5_000

# Caps the broadcast of hot keys. Any key beyond the cap has under 0.01% of the rows and is joined without salting.
MAX_HOT_KEYS = 10_000

# Target input bytes per partition and maximum partition count for `repartition_by_key`.
TASK_BYTES, MAX_TASKS = 8 << 20, 32_768


def _input_bytes(rows: DataFrame) -> int:
    """Return the size of a DataFrame's input files without triggering a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether a DataFrame's total input size is within the session's auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _input_bytes(rows) <= threshold


def repartition_by_key(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition by key for an aggregation or window, scaling the partition count with the input size.

    With the session's fixed shuffle partition count, the partitions would grow instead. The DataFrame is returned
    unchanged if it needs no more partitions than there are cores, or if its size is unknown.
    """
    spark = rows.sparkSession
    size_bytes = _input_bytes(rows)
    num_partitions = min(size_bytes // TASK_BYTES + 1, MAX_TASKS)
    is_size_known = (
        size_bytes < spark._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return (
        rows.repartition(num_partitions, *key)
        if is_size_known and num_partitions > spark.sparkContext.defaultParallelism
        else rows
    )


def salted_join(
    many: DataFrame,
    few: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to one with few rows per key. Supports inner, left, semi and anti joins.

    Hot keys in `many` are found by row count and salted across several tasks. Only the matching rows of `few` are
    replicated. The salt is a hash of the row, so it is deterministic across task retries. Exact duplicates therefore
    share a salt, but both sides are shuffled for this join, so adaptive query execution can split those partitions.

    Falls back to a plain join if a side that is eligible for broadcast is within the broadcast threshold.

    Args:
        keys_from: a cheaper DataFrame with the same keys as `many`, used in its place to detect hot keys.
    """
    on = list(on)
    keys_df = many if keys_from is None else keys_from
    if is_small(few) or (how == "inner" and is_small(keys_df)):
        return many.join(few, on, how)

    max_salts = 4 * get_shuffle_partitions(many.sparkSession)
    key_hash = xxhash64(*on).alias("key_hash")
    hot_keys_df = broadcast(
        keys_df.groupBy(key_hash)
        .count()
        .filter(f"count > {ROWS_PER_SALT}")
        .orderBy(desc("count"), "key_hash")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "key_hash", f"least(ceil(count / {ROWS_PER_SALT}), {max_salts}) AS salts"
        )
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_salts_df = df.select("*", key_hash).join(hot_keys_df, "key_hash", "left")
        return with_salts_df.selectExpr(*df.columns, f"{salt_expr} AS salt")

    salted_df = add_salt(
        many, f"pmod(xxhash64({', '.join(many.columns)}), coalesce(salts, 1))"
    )
    replicated_df = add_salt(few, "explode(sequence(0L, coalesce(salts, 1) - 1))")
    return salted_df.join(replicated_df, [*on, "salt"], how).drop("salt")


def min_struct_by(values: Sequence[str], order_by: Sequence[str]) -> Column:
    """Aggregate to a struct of `values` from the first row by `order_by`, sorting NaN and then null last.

    Both arguments are lists of SQL expressions.
    """
    sort_keys = ", ".join(f"isnull({expr}), {expr}" for expr in order_by)
    return F.expr(f"min_by(struct({', '.join(values)}), struct({sort_keys}))")


def latest(time_col: str) -> str:
    """Return a descending sort expression on a TIMESTAMP_NTZ column, for `min_struct_by` and `first_per_key`."""
    return f"TIMESTAMP_NTZ '1970-01-01' - {time_col}"


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`. Rows are partially aggregated before the shuffle."""
    value_cols = [name for name in rows.columns if name not in key]
    return (
        rows.groupBy(*key)
        .agg(min_struct_by(value_cols, order_by).alias("first"))
        .selectExpr(*key, "first.*")
    )


def with_previous_value(
    rows: DataFrame, key: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Add `previous`, the key's value at its preceding timestamp, using a skew-tolerant lag.

    Timestamps must be unique within a key and values must be non-null. The first window partitions by key and minute.
    The second brings together only the first row of each minute, to get the preceding minute's closing value.
    """
    minute = col("minute_number")
    minute_window = Window.partitionBy(*key, minute).orderBy(time_col)
    full_minute_window = minute_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cross_minute_window = Window.partitionBy(
        *key, when(isnotnull("previous"), minute)
    ).orderBy(time_col)
    return (
        rows.withColumn(
            "minute_number", floor(epoch_seconds(time_col).cast("bigint") / 60)
        )
        .withColumns(
            {
                "previous": lag(value_col).over(minute_window),
                "closing": last(value_col).over(full_minute_window),
            }
        )
        .withColumn(
            "previous", coalesce("previous", lag("closing").over(cross_minute_window))
        )
        .drop("minute_number", "closing")
    )
