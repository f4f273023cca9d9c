"""Tests for physical query plans and the operators that handle data skew."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, lag, spark_partition_id

from pacesetter import schemas
from pacesetter.operators import correlations, groups, market, skew
from pacesetter.plans.loading import filter_recent_feed
from pacesetter.queries.catalog import all_queries
from pacesetter.session import session_settings
from pacesetter.sources.tables import read_table
from pacesetter.storage.scratch import materialize
from tests.comparing import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import day, make_df

QUERIES = all_queries()
LAZY_TOPICS = (
    "returns",
    "lookups",
    "leaders",
    "baskets",
    "market",
    "study",
    "quotes",
    "feed",
    "quality",
)
ANALYSIS_QUERIES = [
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith(LAZY_TOPICS)
    and not name.endswith(("_job", "_model", "_clusters", "_groups"))
]
NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_physical_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_plan_has_no_nested_loop_join_python_udf_or_unpartitioned_window(
    spark, small_dir, name
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert not re.search("CartesianProduct|NestedLoop|Python|InPandas|InArrow", plan)
    for child_node in re.findall(r"Exchange SinglePartition.*\n(.*)", plan):
        assert "Aggregate(key" in child_node


def test_monthly_returns_use_column_pruning_and_predicate_pushdown(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(QUERIES["trailing_total_return"](spark, small_dir))
    scans = re.findall(r"FileScan.*prices\.parquet.*", plan)
    assert scans and all(
        "ReadSchema: struct<ticker:string,snap_date:date,close:double>" in scan
        for scan in scans
    )
    assert all(
        re.search(
            r"PushedFilters: .*IsNotNull\(snap_date\).*LessThanOrEqual\(close", scan
        )
        for scan in scans
    )


def test_stale_and_new_tickers_do_not_block_feed_date_pushdown(spark, small_dir):
    active_starts = [(f"T{i}", "2024-04-19") for i in range(20)]
    starts_df = materialize(
        make_df(
            schemas.READ_STARTS,
            [*active_starts, ("DEAD", "2022-01-03"), ("UNSTORED", None)],
        ),
        "starts",
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            filter_recent_feed(read_table(spark, small_dir, "market_feed"), starts_df)
        )
    recent_filters, older_filters = re.findall(
        r"market_feed\.parquet.*PushedFilters: (.*)", plan
    )
    assert "GreaterThanOrEqual(snap_date,2024-04-19)" in recent_filters
    assert (
        "LessThan(snap_date,2024-04-19)" in older_filters
        and "In(ticker, [DEAD,UNSTORED])" in older_filters
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(how):
    keys = ["HOT"] * 40 + [None] * 20 + ["UNMATCHED"] * 20 + ["COLD", "ALONE"]
    skewed_df = make_df(
        "key STRING, number INT", [(key, i // 2) for i, key in enumerate(keys)]
    )
    lookup_df = make_df(
        "key STRING, value INT",
        [("HOT", 1), ("HOT", 2), ("COLD", 3), ("SPARE", 4), (None, 5)],
    )
    assert_same_rows(
        skew.salted_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("as_if_large")
def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(30_000).selectExpr("id AS key", "-id AS value")
    with session_settings(spark, NO_COALESCE_CONF):
        partition_sizes = dict(
            collect_rows(
                skew.salted_join(skewed_df, lookup_df, ["key"])
                .groupBy(spark_partition_id())
                .count()
            )
        ).values()
    assert sum(partition_sizes) == 30_000 and max(partition_sizes) < 2 * 30_000 / 32


@pytest.mark.usefixtures("as_if_large")
def test_lookup_hot_keys_are_counted_once_for_both_dates(spark, small_dir):
    with session_settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        plan = get_physical_plan(QUERIES["close_on_date"](spark, small_dir))
    assert len(re.findall(r"FileScan.*lookups\.parquet", plan)) == 2


@pytest.mark.usefixtures("as_if_large")
def test_aqe_skew_join_handles_exact_duplicates(spark):
    skewed_df = materialize(
        spark.range(0, 60_000, numPartitions=8).selectExpr(
            "IF(id % 100 > 0, 0, id) AS key"
        ),
        "copies",
    )
    lookup_df = spark.range(1_000).groupBy(col("id").alias("key")).count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
    }
    with session_settings(spark, {**NO_COALESCE_CONF, **skew_conf}):
        joined_df = skew.salted_join(skewed_df, lookup_df, ["key"], "left")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_daily_series_partition_count_scales_with_input_size(
    spark, awkward_dir, monkeypatch
):
    min_partitions = spark.sparkContext.defaultParallelism + 20
    monkeypatch.setattr(
        skew,
        "TASK_BYTES",
        skew._input_bytes(read_table(spark, awkward_dir, "prices")) // min_partitions,
    )
    returns_df = QUERIES["daily_trailing_return"](spark, awkward_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(ticker.*, (\d+)\), REPARTITION_BY_NUM",
        get_physical_plan(returns_df),
    )
    assert (
        len(partition_counts) == 2 and min(map(int, partition_counts)) >= min_partitions
    )
    assert_matches_sql(returns_df, "daily_trailing_return", awkward_dir)


def test_repartition_is_skipped_when_input_size_is_unknown(spark):
    df = spark.createDataFrame(
        spark.sparkContext.parallelize([("A",)]), "ticker STRING"
    )
    assert skew.repartition_by_key(df, "ticker") is df


def test_with_previous_value_matches_window_lag(spark):
    df = spark.range(3_000).selectExpr(
        "id % 3 AS key",
        "TIMESTAMP_NTZ '2024-03-09 23:00:00' + make_dt_interval(0, 0, 0, id * id / 700) AS at",
        "double(hash(id)) AS value",
    )
    expected_df = df.withColumn(
        "previous", lag("value").over(Window.partitionBy("key").orderBy("at"))
    )
    assert_same_rows(skew.with_previous_value(df, ["key"], "at", "value"), expected_df)


def test_rank_correlation_is_exact_with_many_ties():
    rng = np.random.default_rng(0)
    past_returns = np.where(rng.random(900) < 1 / 3, 1.5, rng.normal(size=900).round(1))
    forward_returns = np.where(
        rng.random(900) < 1 / 3, 0.0, past_returns + rng.normal(size=900)
    )
    rows = [
        (str(fund_id), "2024-01-01", *pair)
        for fund_id, pair in enumerate(zip(past_returns + 0.0, forward_returns))
    ]
    rows += [(str(fund_id), "2024-02-01", 1.0, float(fund_id)) for fund_id in range(3)]
    schema = (
        "ticker STRING, report_month DATE, return_pct DOUBLE, forward_change DOUBLE"
    )
    actual_df = market.compute_momentum_correlations(make_df(schema, rows))
    expected_corr = (
        pd.Series(past_returns).rank().corr(pd.Series(forward_returns).rank())
    )
    assert_same_rows(
        actual_df,
        [(day("2024-01-01"), 900, expected_corr), (day("2024-02-01"), 3, None)],
    )


def test_blockwise_basket_correlations_emit_each_pair_once(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(correlations, "BLOCK_TICKERS", 3)
    assert_matches_sql(
        QUERIES["basket_correlations"](spark, awkward_dir),
        "basket_correlations",
        awkward_dir,
    )


def test_connected_components_converge_in_few_iterations_on_long_chains(monkeypatch):
    node_ids = random.Random(0).sample(range(10_000), 600)
    chains = [node_ids[:300], sorted(node_ids[300:])]
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    materialize_calls = []
    monkeypatch.setattr(
        groups,
        "materialize",
        lambda *args: materialize_calls.append(1) or materialize(*args),
    )
    roots_df = groups.find_component_roots(make_df("child LONG, parent LONG", edges))
    assert_same_rows(
        roots_df,
        [
            (node, min(chain))
            for chain in chains
            for node in chain
            if node != min(chain)
        ],
    )
    assert len(materialize_calls) <= 12
