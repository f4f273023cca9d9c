import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pacesetter.llm import mixing
from pacesetter.session import session_settings
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import with_clashing_columns
from tests.samples import make_df


def documents(rows):
    """Build a documents DataFrame from (doc_id, source, word count) tuples."""
    records = [
        (doc_id, source, None if num_words is None else "word " * num_words)
        for doc_id, source, num_words in rows
    ]
    return with_clashing_columns(
        make_df("doc_id BIGINT, source STRING, text STRING", records)
    )


def make_weights_df(*rows):
    return make_df("source STRING, weight DOUBLE", rows)


def collect_totals_by_source(plan_df) -> dict:
    totals_df = plan_df.groupBy("source", "source_size", "target").agg(
        F.sum("taken"), F.sum("copies"), count("*")
    )
    return {source: totals for source, *totals in collect_rows(totals_df)}


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, 500, 60).astype(float)
    probs = rng.random(60)
    sizes[:9] = 7
    samples = np.array(
        [mixing.run_flight_phase(probs, sizes, rng) for _ in range(1_500)]
    )
    assert (
        ((samples % 1 > 0).sum(axis=1) <= mixing.LANDING_SIZE).all()
        and samples.min() == 0
        and samples.max() == 1
    )
    assert samples @ sizes == pytest.approx(probs @ sizes) and samples.sum(
        axis=1
    ) == pytest.approx(probs.sum())
    assert samples.mean(axis=0) == pytest.approx(probs, abs=0.05)


def test_cyclic_weights_follow_code_point_order_across_partitions(spark):
    sources = ["", "B", "a", *(f"s{i}" for i in range(1, 40)), "～", "😀"]
    docs = documents((1, source, 1) for source in [None, *sources, *sources])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = mixing.assign_cyclic_weights(docs, (3, 1, 2))
    assert_same_rows(
        actual,
        [
            (source, (3.0, 1.0, 2.0)[rank % 3])
            for rank, source in enumerate([*sorted(sources), None])
        ],
    )


def test_excess_over_source_capacity_is_redistributed():
    docs = documents(
        [(1, "a", 10), (2, "b", 30), (3, None, 60), (4, "empty", 0), (5, "empty", None)]
    )
    plan_df = mixing.plan_mix(
        docs,
        make_weights_df(("a", 3), ("b", 2), ("b", 1), (None, 1), ("empty", 5)),
        share=1.5,
    )
    targets = {
        source: target
        for source, (_, target, *_) in collect_totals_by_source(plan_df).items()
    }
    assert targets == pytest.approx({"a": 20, "b": 60, None: 70, "empty": 0})


@pytest.mark.usefixtures("as_if_large")
def test_skewed_source_sampled_in_blocks_meets_word_and_document_targets():
    sizes = np.random.default_rng(0).lognormal(4, 1, 3_000).astype(int).tolist()
    docs = documents(
        (doc_id, "hot" if doc_id % 3 else f"s{doc_id % 2}", num_words)
        for doc_id, num_words in enumerate(sizes)
    )
    weights_df = make_weights_df(("hot", 3), ("s0", 2), ("s1", 1))
    plan_df = mixing.plan_mix(docs, weights_df, share=0.8, block_rows=100)
    for (
        source_size,
        target,
        sampled_words,
        copies,
        num_docs,
    ) in collect_totals_by_source(plan_df).values():
        assert sampled_words == pytest.approx(target, rel=0.005)
        assert copies == pytest.approx(num_docs * target / source_size, abs=4)
    assert {copies for copies, in collect_rows(plan_df.select("copies"))} == {0, 1, 2}
    assert_same_rows(
        mixing.plan_mix(docs.repartition(3), weights_df, share=0.8, block_rows=100),
        plan_df,
    )


def test_apply_mix_replicates_rows_according_to_plan():
    rows = [
        (1, "twice", 5),
        (1, "twice", 5),
        (None, "twice", 50_000),
        (2, "twice", None),
        (1, "unweighted", 5),
    ]
    docs = documents(rows)
    plan_df = mixing.plan_mix(
        docs, make_weights_df(("twice", 1), ("unweighted", float("nan"))), share=2
    )
    assert_same_rows(
        plan_df.select("doc_id", "taken"),
        [(1, 10), (1, 10), (None, 100_000), (2, 0), (1, 0)],
    )
    assert_same_rows(mixing.apply_mix(docs, plan_df), documents(rows[:4] * 2))


def test_empty_input_returns_empty_mix():
    docs = documents([])
    assert (
        collect_rows(
            mixing.apply_mix(
                docs, mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, (1,)))
            )
        )
        == []
    )
