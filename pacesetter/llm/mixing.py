"""Mix sources to target weights using balanced sampling.

A source's target determines the expected number of copies of each of its documents. The integer part is always
included, and the fractional part is sampled with the cube method of Deville and Tillé, "Efficient Balanced Sampling"
(2004). The *flight phase* runs a random walk on the inclusion probabilities, preserving their expectations and the
source's word and document totals, until all but a few are 0 or 1. The *landing phase* rounds the rest.

The flight phase runs on bounded-size blocks of each source, and undecided documents are pooled for the next round.
Each source therefore has one landing phase regardless of size, and ends up within a few documents of its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    expr,
    inline,
    isnan,
    least,
    lit,
    pmod,
    regexp_count,
    try_divide,
    when,
    xxhash64,
)

from pacesetter.llm.columns import (
    WORD_PATTERN,
    constant_array,
    null_to_max,
    null_to_empty,
)
from pacesetter.llm.tables import join_decisions
from pacesetter.operators.skew import salted_join
from pacesetter.storage.scratch import materialize

# The flight phase stops at this many undecided documents. The landing phase enumerates all their roundings.
LANDING_SIZE = 12

# Relative error in the word target that the landing phase penalizes as much as one extra document.
_WORD_TOLERANCE = 0.001

_EPSILON = 1e-9


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin from `weights`, in code-point order with nulls last."""
    sorted_sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed_sources = sorted_sources.selectExpr(
        "source", "spark_partition_id() AS part", "monotonically_increasing_id() AS n"
    )
    indexed_sources = materialize(indexed_sources, "sources")
    partition_stats = (
        indexed_sources.groupBy("part")
        .agg(F.count("*"), F.min("n"))
        .orderBy("part")
        .collect()
    )
    offsets = [0] * (partition_stats[-1].part + 1 if partition_stats else 1)
    for (partition_id, _, first_id), preceding_rows in zip(
        partition_stats,
        accumulate((count for _, count, _ in partition_stats), initial=0),
    ):
        offsets[partition_id] = preceding_rows - first_id
    rank = col("n") + constant_array(offsets, "bigint")[col("part")]
    return indexed_sources.select(
        "source",
        constant_array(weights, "double")[(rank % len(weights)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    block_rows: int = 4_000,
) -> DataFrame:
    """Compute how many `copies` of each document (`doc_id`, `text`, `source`) to include in the mix.

    Each row also has the document's word count (`size`), the sampled word count (`taken`), its `source` with the
    `source_size` and `target` in words, and a `digest` that `apply_mix` uses as a join key. The result depends on
    the seed but not on the order or partitioning of `docs`.

    Null or empty text has size 0. Null is treated as a regular source. A source with no words or no positive weight
    has a target of 0, and a source with multiple weights uses the largest. Every row is planned, including those
    with null or duplicate ids; rows with the same id, source and text all count and share one sampling decision.
    Documents are never split, so a very long one can make a small source miss its target. Empty input yields empty
    output, and other columns are ignored.

    Args:
        weights: the `weight` of each `source`.
        share: word budget of the mix as a multiple of the corpus word count, allocated to sources by weight.
        max_copies: maximum copies per document. A source's shortfall is redistributed to the others by weight.
        block_rows: approximate number of documents a task holds at a time.
    """
    if block_rows < 4 * LANDING_SIZE:
        raise ValueError(
            f"a block must hold at least {4 * LANDING_SIZE} documents, not {block_rows}"
        )
    word_count = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("bigint")
    doc_stats = docs.select(
        col("doc_id").cast("bigint"),
        "source",
        _digest().alias("digest"),
        word_count.alias("size"),
    )
    sampling_units = materialize(
        doc_stats.groupBy(*doc_stats.columns).agg(F.count("*").alias("repeats")),
        "units",
    )
    source_targets = materialize(
        _compute_source_targets(sampling_units, weights, share, max_copies), "targets"
    )

    sampling_rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(max_copies))
    )
    pending = salted_join(
        sampling_units.withColumn("stratum", _stratum()), source_targets, ["stratum"]
    ).withColumn("copies", sampling_rate)
    max_pending = source_targets.agg(F.max("open")).first()[0] or 0
    decided_dfs = []
    while max_pending > block_rows:
        sampled = materialize(_sample_blocks(pending, block_rows, seed), "flight")
        decided_dfs.append(sampled.filter("copies = floor(copies)"))
        pending = sampled.filter("copies <> floor(copies)").withColumn(
            "open", _num_blocks(block_rows) * LANDING_SIZE
        )
        max_pending = -(-max_pending // block_rows) * LANDING_SIZE
    decisions = reduce(
        DataFrame.union, decided_dfs, _sample_blocks(pending, block_rows, seed)
    )
    plan = decisions.withColumns(
        {
            "copies": col("copies").cast("int"),
            "row": expr("explode(sequence(1, repeats))"),
        }
    )
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "copies",
        "digest",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Emit each row of `docs` the number of times planned by `plan_mix`, with all columns unchanged."""
    join_keys = {"doc": null_to_max("doc_id"), "digest": _digest()}
    copies = (
        plan.filter("copies > 0")
        .select(join_keys["doc"].alias("doc"), "digest", "copies")
        .distinct()
    )
    return join_decisions(docs, join_keys, copies).select(
        inline(array_repeat("row", col("copies")))
    )


def _digest() -> Column:
    return xxhash64(_stratum(), "text")


def _stratum() -> Column:
    """Hash `source` into a non-null join key."""
    return xxhash64("source")


def _num_blocks(block_rows: int) -> Column:
    return ceil(col("open") / block_rows)


def _compute_source_targets(
    sampling_units: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target and number of undecided sampling units (`open`).

    Uses water-filling: the words per unit of weight increase until sources with spare capacity cover the shortfall.
    """
    stratum = _stratum().alias("stratum")
    sizes = sampling_units.groupBy(stratum).agg(
        expr("sum(size * repeats) AS source_size"), expr("count(*) AS open")
    )
    valid_weights = weights.filter(~isnan("weight") & (col("weight") > 0)).groupBy(
        stratum
    )
    sources = sizes.join(
        valid_weights.agg(expr("double(max(weight)) AS weight")), "stratum", "left"
    ).fillna({"weight": 0})
    sources = materialize(sources, "sources")

    capacity = col("source_size") * max_copies
    weight = col("weight")
    level, previous_level = 0.0, -1.0
    while level > previous_level:
        is_exhausted = capacity <= weight * level
        remaining_budget = F.sum("source_size") * share - F.sum(
            when(is_exhausted, capacity).otherwise(0)
        )
        # Sum as decimals so the result doesn't depend on row order.
        remaining_weight = F.sum(
            when(~is_exhausted, weight.cast("decimal(38, 15)"))
        ).cast("double")
        previous_level = level
        level = max(
            level,
            sources.agg(try_divide(remaining_budget, remaining_weight)).first()[0]
            or 0.0,
        )
    return sources.select(
        "stratum",
        "source_size",
        "open",
        least(capacity, weight * level).alias("target"),
    )


def _sample_blocks(pending: DataFrame, block_rows: int, seed: int) -> DataFrame:
    """Run the flight phase on every block, followed by the landing phase for sources that fit in one block."""

    def sample_block(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [("size", "descending"), ("digest", "ascending"), ("doc_id", "ascending")]
        )
        num_pending = block["open"][0].as_py()
        target = block["target"][0].as_py()
        rng = np.random.default_rng(
            [value % 2**64 for value in (seed, num_pending, *(k.as_py() for k in key))]
        )
        word_counts = (block["size"].to_numpy() * block["repeats"].to_numpy()).astype(
            float
        )
        probs, base_copies = np.modf(block["copies"].to_numpy())
        probs = run_flight_phase(probs, word_counts, rng)
        if num_pending <= block_rows:
            probs = run_landing_phase(
                probs, word_counts, max(_WORD_TOLERANCE * target, 1), rng
            )
        return block.set_column(
            block.column_names.index("copies"), "copies", [base_copies + probs]
        )

    with_block_ids = pending.withColumn(
        "block", pmod(xxhash64("doc_id", "digest", "open"), _num_blocks(block_rows))
    )
    return (
        with_block_ids.groupBy("stratum", "block")
        .applyInArrow(sample_block, with_block_ids.schema.toNullable())
        .drop("block")
    )


def run_flight_phase(
    probs: np.ndarray, word_counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move inclusion probabilities to 0 or 1 until at most `LANDING_SIZE` remain fractional.

    The expected document and word totals are preserved. For three documents, the direction that preserves both is
    the cross product of their word counts with (1, 1, 1). Disjoint triples move simultaneously, each until one
    probability reaches 0 or 1. The nearer bound is chosen more often, so that the expected step is zero.
    """
    probs = _snap_to_bounds(probs)
    while len(pending := np.flatnonzero(probs % 1)) > LANDING_SIZE:
        triples = pending[
            : 3 * min(len(pending) // 3, len(pending) - LANDING_SIZE)
        ].reshape(-1, 3)
        direction = np.cross(word_counts[triples], np.ones(3))
        direction[~direction.any(axis=1)] = (1, -1, 0)
        triple_probs = probs[triples]
        forward = _max_step(triple_probs, direction)
        backward = _max_step(triple_probs, -direction)
        step = np.where(
            rng.random(len(triple_probs)) * (forward + backward) < backward,
            forward,
            -backward,
        )
        probs[triples] = _snap_to_bounds(triple_probs + step[:, None] * direction)
    return probs


def run_landing_phase(
    probs: np.ndarray,
    word_counts: np.ndarray,
    tolerance: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Round the remaining fractional probabilities to 0 or 1.

    A rounding is sampled according to its likelihood, penalized by its errors in the word and document totals.
    """
    pending = np.flatnonzero(probs % 1)
    pending_probs = probs[pending]
    roundings = np.arange(1 << len(pending))[:, None] >> np.arange(len(pending)) & 1
    squared_errors = (
        (roundings - pending_probs) @ word_counts[pending] / tolerance
    ) ** 2 + (roundings - pending_probs).sum(axis=1) ** 2
    log_weights = (
        roundings @ np.log(pending_probs / (1 - pending_probs)) - squared_errors / 2
    )
    rounded = probs.copy()
    rounded[pending] = roundings[
        np.argmax(log_weights + rng.gumbel(size=len(roundings)))
    ]
    return rounded


def _max_step(probs: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each triple's largest step along `direction` that keeps its probabilities in [0, 1]."""
    with np.errstate(divide="ignore"):
        return (np.where(direction > 0, 1 - probs, probs) / np.abs(direction)).min(
            axis=1
        )


def _snap_to_bounds(probs: np.ndarray) -> np.ndarray:
    nearest = np.rint(probs)
    return np.where(np.abs(probs - nearest) < _EPSILON, nearest, probs)
