"""Size-balanced sharding using sampled split points. All per-record processing uses DataFrame operations.

The keys are split into many more ranges than shards (see `ranges`), and consecutive ranges are grouped into shards
by their exact sizes. Records are numbered within each range, so no task has to sort a whole shard.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, greatest, lit, row_number, struct

from pacesetter.llm.columns import constant_array, null_to_max
from pacesetter.llm.ranges import Ranges, plan_ranges

RANGES_PER_SHARD = 32
RANGE_BYTES = 256 << 20


def assign_shards(
    records: DataFrame,
    n_shards: int,
    key: Column,
    tiebreaker: Column,
    size: Column,
    tolerance: float = 0.05,
) -> DataFrame:
    """Assign each record a zero-based `shard` and a consecutive zero-based `slot`, ordered by key and tiebreaker.

    Shards hold contiguous key ranges, and the result doesn't depend on input order or partitioning. Using a hash as
    the key randomizes the record order; using a hash of the text also co-locates identical texts.

    Null keys and tiebreakers sort last, and a size that is null or below 1 counts as 1. Duplicate rows get adjacent
    slots in the same shard. Records are never split, so a very large one makes its shard larger than the others, and
    some shards are empty if there are too few records. Empty input gives empty output. Existing `shard` and `slot`
    columns are replaced, and all other columns are preserved.

    Args:
        key: integer sort key.
        tiebreaker: integer that orders records with the same key.
        size: record size used to balance the shards.
        tolerance: how far a boundary may move to keep a key's records together, as a fraction of the shard size.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    keyed = records.select(
        struct("*").alias("row"),
        null_to_max(key).alias("key"),
        null_to_max(tiebreaker).alias("tie"),
        greatest(size.cast("bigint"), lit(1)).alias("size"),
    )
    ranges = plan_ranges(keyed, RANGE_BYTES, at_least=n_shards * RANGES_PER_SHARD)
    shard_starts = _find_shard_starts(ranges, n_shards, tolerance)
    range_to_shard = [bisect_right(shard_starts, i) - 1 for i in range(len(ranges))]
    row_offsets = [0, *accumulate(ranges.counts)]
    slot_offsets = (
        row_offsets[i] - row_offsets[shard_starts[shard]]
        for i, shard in enumerate(range_to_shard)
    )

    range_id = col("range")
    index_in_range = (
        row_number().over(Window.partitionBy(range_id).orderBy("key", "tie")) - 1
    )
    input_cols = (
        col("row")[name].alias(name)
        for name in records.columns
        if name.lower() not in ("shard", "slot")
    )
    return keyed.withColumn("range", ranges.locate()).select(
        *input_cols,
        constant_array(range_to_shard, "int")[range_id].alias("shard"),
        (constant_array(slot_offsets, "bigint")[range_id] + index_in_range).alias(
            "slot"
        ),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _find_shard_starts(ranges: Ranges, n_shards: int, tolerance: float) -> list[int]:
    """Return the id of the first range in each shard."""
    size_offsets = [0, *accumulate(ranges.sizes)]
    shard_size = size_offsets[-1] / n_shards
    key_boundaries = [
        range_id
        for range_id in range(len(size_offsets))
        if not ranges.continues_key(range_id)
    ]

    def find_nearest_boundary(range_ids: Sequence[int], target_offset: float) -> int:
        upper = bisect_left(range_ids, target_offset, key=size_offsets.__getitem__)
        return min(
            range_ids[max(upper - 1, 0) : upper + 1],
            key=lambda i: abs(size_offsets[i] - target_offset),
        )

    shard_starts = [0]
    for target_offset in (shard * shard_size for shard in range(1, n_shards)):
        start = find_nearest_boundary(key_boundaries, target_offset)
        if abs(size_offsets[start] - target_offset) > tolerance * shard_size:
            start = find_nearest_boundary(range(len(size_offsets)), target_offset)
        shard_starts.append(max(start, shard_starts[-1]))
    return shard_starts
