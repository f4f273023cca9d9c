"""Size-balanced range partitioning using sampled split points.

Spark's built-in range partitioning balances row counts rather than bytes and resamples on every run. These ranges
balance any size measure and depend only on the input records.

Each record has a `key`, a `tie` column that breaks ties within a key, and a positive `size`. All three are non-null
BIGINT. Records with the same key share a range unless that key alone exceeds the range size. Records with the same
key and tiebreaker always share a range.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    greatest,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from pacesetter.llm.columns import MAX_LONG, MIN_LONG, constant_array
from pacesetter.storage.scratch import materialize

# Together these bound the sample collected to the driver, regardless of the record count.
MAX_RANGES = 16_384
SAMPLES_PER_RANGE = 32

# Ranges larger than this multiple of the target size are split.
MAX_SIZE_FACTOR = 2

SortKey = tuple[int, int]
Sample = Sequence[tuple[SortKey, float]]


@dataclass(frozen=True)
class Ranges:
    """Contiguous key ranges, each with a `(key, tie)` lower bound, an exact size and a record count."""

    starts: list[SortKey]
    sizes: list[int]
    counts: list[int]

    def __len__(self) -> int:
        return len(self.starts)

    def locate(self) -> Column:
        """Return an expression for the id of the range that contains each record."""
        return _locate(self.starts)

    def continues_key(self, range_id: int) -> bool:
        """Return whether a range starts within one key's records rather than at a key boundary."""
        return range_id < len(self) and self.starts[range_id][1] != MIN_LONG

    def spread_keys(self) -> set[int]:
        """Return the keys whose records may span multiple ranges."""
        return {
            key
            for range_id, (key, _) in enumerate(self.starts)
            if self.continues_key(range_id)
        }

    def deal(self, records: DataFrame, *extra_sort_cols: Column | str) -> DataFrame:
        """Add a `range` id column, repartition to one partition per range, and sort within partitions."""
        with_range = records.withColumn("range", self.locate())
        return with_range.repartitionById(len(self), "range").sortWithinPartitions(
            "key", "tie", *extra_sort_cols
        )


def plan_ranges(records: DataFrame, range_size: int, at_least: int = 1) -> Ranges:
    """Split the keys into ranges of about `range_size`, or smaller if that would give fewer than `at_least` ranges.

    Ranges are larger if there would otherwise be more than `MAX_RANGES`. Starting from a single range, each oversized
    range is split at the quantiles of a size-weighted sample until none is both oversized and splittable.
    """
    records = materialize(records.select("key", "tie", "size"), "keys")
    ranges, splittable = _measure_ranges(records, [(MIN_LONG, MIN_LONG)])
    total_size = ranges.sizes[0]
    target_size = max(
        min(range_size, total_size / at_least), total_size / MAX_RANGES, 1
    )
    while oversized := {
        range_id
        for range_id in splittable
        if ranges.sizes[range_id] > MAX_SIZE_FACTOR * target_size
    }:
        starts = set(ranges.starts)
        sample = _sample_ranges(
            records, ranges, oversized, target_size / SAMPLES_PER_RANGE
        )
        for _, range_sample in groupby(
            sample, lambda point: bisect_right(ranges.starts, point[0])
        ):
            starts.update(_choose_split_points(list(range_sample), target_size))
        if len(starts) == len(ranges):
            break
        ranges, splittable = _measure_ranges(records, sorted(starts))
    return ranges


def partition_by_hash_range(records: DataFrame, range_size: int) -> DataFrame:
    """Partition and sort records like `Ranges.deal`, using equal-width ranges over hashed keys.

    For hashes, equal-width ranges need no sampling and are better balanced than sampled ones. Ranges are about
    `range_size`, or smaller so that every core gets the same number of them.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    min_ranges = -(-(records.agg(F.sum("size")).first()[0] or 1) // range_size)
    n_ranges = min(min_ranges + -min_ranges % min(min_ranges, cores), MAX_RANGES)
    with_range = records.withColumn(
        "range", shiftright((shiftright("key", 32) + 2**31) * n_ranges, 32).cast("int")
    )
    return with_range.repartitionById(n_ranges, "range").sortWithinPartitions(
        "key", "tie"
    )


def _locate(starts: Sequence[SortKey]) -> Column:
    """Build a binary search expression for the index of the last range start at or before a record's sort key."""
    keys, ties = (constant_array(values, "bigint") for values in zip(*starts))
    key, tie = col("key"), col("tie")

    def search_step(index: Column, stride: Column) -> Column:
        probe = index + stride
        start_key = get(keys, probe)
        start_tie = get(ties, probe)
        return when(
            (start_key < key) | ((start_key == key) & (start_tie <= tie)), probe
        ).otherwise(index)

    strides = (1 << power for power in reversed(range(len(starts).bit_length())))
    return aggregate(constant_array(strides, "int"), lit(0), search_step)


def _measure_ranges(
    records: DataFrame, starts: list[SortKey]
) -> tuple[Ranges, list[int]]:
    """Compute each range's size and record count, and list the ids of ranges with multiple distinct sort keys."""
    has_multiple_keys = expr("min(key) < max(key) OR min(tie) < max(tie)")
    stats = (
        records.groupBy(_locate(starts).alias("range"))
        .agg(F.sum("size"), F.count("*"), has_multiple_keys)
        .collect()
    )
    sizes = [0] * len(starts)
    counts = [0] * len(starts)
    for range_id, size, count, _ in stats:
        sizes[range_id], counts[range_id] = size, count
    return Ranges(starts, sizes, counts), [
        range_id for range_id, *_, is_splittable in stats if is_splittable
    ]


def _sample_ranges(
    records: DataFrame, ranges: Ranges, range_ids: set[int], interval: float
) -> Sample:
    """Sample about one record per `interval` of size from the given ranges.

    Returns the sampled sort keys in order, each weighted by the size it represents.
    """
    is_selected = constant_array(
        (int(i in range_ids) for i in range(len(ranges))), "boolean"
    )[ranges.locate()]
    uniform = shiftrightunsigned(xxhash64("key", "tie", lit(len(ranges))), 11) / 2**53
    sampled = records.filter((uniform * interval < col("size")) & is_selected)
    points = sampled.groupBy("key", "tie").agg(
        F.sum(greatest("size", lit(int(interval))))
    )
    return sorted(((key, tie), weight) for key, tie, weight in points.collect())


def _choose_split_points(
    sample: Sample, target_size: float, level: int = 0
) -> Iterator[SortKey]:
    """Yield split points at the sample's weighted quantiles.

    Splits fall on key boundaries, except that an oversized key is isolated and split by its tiebreaker.
    """
    current_size = 0
    for value, points in groupby(sample, lambda point: point[0][level]):
        points = list(points)
        weight = sum(weight for _, weight in points)
        (key, _), _ = points[0]
        start, end = (
            (key, bound) if level else (bound, MIN_LONG)
            for bound in (value, min(value + 1, MAX_LONG))
        )
        if weight > target_size:
            yield from (start, end)
            if not level and len(points) > 1:
                yield from _choose_split_points(
                    points, weight / round(weight / target_size), level=1
                )
            current_size = 0
        elif current_size + weight / 2 > target_size:
            yield start
            current_size = weight
        else:
            current_size += weight
