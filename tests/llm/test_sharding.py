from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from pacesetter.llm.columns import MAX_LONG, MIN_LONG
from pacesetter.llm.queries import document_shards
from pacesetter.llm.ranges import MAX_SIZE_FACTOR, plan_ranges
from pacesetter.llm.sharding import assign_shards, write_shards
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import assert_native_plan, with_clashing_columns
from tests.samples import make_df


@pytest.fixture
def skewed(spark):
    """Return skewed data: one hot key has a third of the rows, the rest about five each, and sizes grow with the key."""
    return spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, 777, id DIV 8) AS group", "1 + id DIV 100 AS load"
    )


def run_assign_shards(df, num_shards: int):
    return assign_shards(df, num_shards, col("group"), col("id"), col("load"))


def assert_contiguous_slots(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_ranges_stay_within_size_limit(skewed):
    df = skewed.selectExpr("group AS key", "id AS tie", "load AS size")
    ranges = plan_ranges(df, 20_000)
    assert (
        sum(ranges.counts) == 30_000 and max(ranges.sizes) <= MAX_SIZE_FACTOR * 20_000
    )
    assert {
        key for i, (key, _) in enumerate(ranges.starts) if ranges.continues_key(i)
    } == {777}


def test_shards_are_balanced_key_ranges_and_only_hot_key_is_split(skewed):
    sharded_df = run_assign_shards(skewed, 7)
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [(row.group, row.id) for row in rows] == sorted(
        collect_rows(skewed.select("group", "id"))
    )
    assert_contiguous_slots(rows)
    loads = [sum(row.load for row in rows if row.shard == shard) for shard in range(7)]
    assert loads == pytest.approx([sum(loads) / 7] * 7, rel=0.06)
    shards_per_group = Counter(
        group for group, _ in {(row.group, row.shard) for row in rows}
    )
    assert [
        group for group, num_shards in shards_per_group.items() if num_shards > 1
    ] == [777]
    assert_same_rows(run_assign_shards(skewed.repartition(3), 7), rows)
    assert_native_plan(sharded_df)


def test_edge_case_rows_preserve_columns_and_get_unique_slots():
    rows = [
        (None, None, None),
        (1, MIN_LONG, 0),
        (MAX_LONG, MAX_LONG, 10**9),
        (2, 5, -4),
        *[(3, 6, 50)] * 4,
    ]
    df = with_clashing_columns(
        make_df("id BIGINT, group BIGINT, load BIGINT", rows)
    ).withColumn("a.b", lit(1))
    sharded_df = run_assign_shards(df.withColumn("shard", lit("old")), 16)
    assert_same_rows(sharded_df.drop("shard", "slot"), df)
    assert_contiguous_slots(sharded_df.collect())
    assert sharded_df.filter("shard NOT BETWEEN 0 AND 15").isEmpty()
    assert collect_rows(run_assign_shards(df.limit(0), 16)) == []


def test_shards_round_trip_through_parquet(spark, skewed, tmp_path):
    sharded_df = run_assign_shards(skewed, 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df,
    )


def test_sample_documents_are_balanced_across_shards(spark, large_dir):
    rows = document_shards(spark, large_dir).collect()
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(16)]
    assert len({row.doc_id for row in rows}) == len(rows) and max(sizes) < 1.15 * min(
        sizes
    )
    assert_contiguous_slots(rows)
