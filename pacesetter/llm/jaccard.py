"""Exact Jaccard similarity self-join on word n-grams, implemented as a blocked sparse matrix product.

If A is the matrix of documents by n-grams (see `incidence`), A @ A.T holds every pairwise intersection size. The
product is computed in tiles, one per pair of row blocks, and each tile emits only a spanning forest of its matches.

1. Sort rows so that similar ones are likely to be adjacent, and multiply the diagonal tiles. This connects nearly
   all members of a duplicate group at a cost linear in the group's size.
2. Re-block rows by the groups found so far. Multiply every tile whose blocks share a rare column, have compatible
   sizes and are not already a single group. No other tile can connect two groups, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from pacesetter.llm.arrays import (
    rebatch_by_weight,
    lengths_to_offsets,
    from_blobs,
    find_run_offsets,
    lengths_to_run_ids,
    span_indices,
    to_blobs,
)
from pacesetter.llm.incidence import ENTRY_DTYPE, build_incidence_rows
from pacesetter.llm.links import LINK, to_star_edges, find_connected_components
from pacesetter.llm.postings import generate_candidate_pairs
from pacesetter.llm.tables import settle, join_decisions
from pacesetter.operators.skew import salted_join
from pacesetter.session import get_shuffle_partitions
from pacesetter.storage.scratch import materialize

# A row in a block: its graph node ID, n-gram count and entry count.
_ROW_DTYPE = np.dtype([("node", "<i8"), ("size", "<i8"), ("length", "<i8")])

# Per-row overhead, measured in entries, so that one limit bounds both the rows and the entries in a block.
_ROW_LOAD = 1024

# Use dense multiplication for columns that contribute to more than 1 / _DENSE_FACTOR of a tile's cells.
_DENSE_FACTOR = 256
_COLUMN_CHUNK_SIZE = 2048

# Tiles are processed in square groups this many blocks wide. A block is shuffled and transposed once per tile group.
_TILE_GROUP_WIDTH = 8

_BLOCKS_SCHEMA = (
    "rows BINARY, entries BINARY, sole_node BIGINT, smallest BIGINT, largest BIGINT, "
    "lists ARRAY<STRUCT<list: BIGINT, indexed: BOOLEAN>>"
)


@dataclass
class Block:
    """A block of sparse matrix rows, with their entries stored contiguously."""

    rows: np.ndarray
    entries: np.ndarray

    @cached_property
    def by_column(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The block in compressed sparse column form: row indices, one entry per column, and column offsets."""
        order = np.argsort(self.entries["column"])
        offsets = find_run_offsets(self.entries["column"][order])
        return (
            lengths_to_run_ids(self.rows["length"])[order],
            self.entries[order[offsets[:-1]]],
            offsets,
        )


def find_jaccard_groups(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.75,
    block_bytes: int = 8 << 20,
    tile_rows: int = 512,
) -> DataFrame:
    """Group near-duplicate documents into connected components by Jaccard similarity.

    Returns each `doc_id` with `n_shingles`, the size of its shingle set, and `component_id`, the smallest ID in its
    component.

    A document's shingles are the distinct word n-grams of its full `text`, with ASCII letters lowercased. A text
    with fewer than `n` words forms one n-gram. Two documents are connected if their Jaccard similarity is at least
    `threshold`. The only approximation is that n-grams are compared by 64-bit hash.

    Text that is null or has no words has no shingles and matches nothing. Rows with a null ID are dropped. Rows
    sharing an ID are merged into one row with all their edges and the largest set size, and `n_rows` counts them.
    Empty input produces empty output, and other columns are ignored.

    Args:
        block_bytes: Bytes of text that a task converts to n-grams at a time.
        tile_rows: Maximum number of rows on each side of a tile.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"n must be positive and the threshold in (0, 1], not {n} and {threshold}"
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    max_load = tile_rows * _ROW_LOAD
    rows = settle(
        build_incidence_rows(docs, n, exact_threshold, block_bytes), "incidence"
    )
    candidates = rows.filter("probed > 0").withColumn(
        "load", expr(f"length(entries) DIV {ENTRY_DTYPE.itemsize} + {_ROW_LOAD}")
    )

    groups = find_connected_components(
        _diagonal_links(candidates, exact_threshold, max_load)
    )
    blocks = materialize(
        _blocks_by_group(_with_root(candidates, groups, "node"), max_load), "blocks"
    )
    groups = find_connected_components(
        groups.union(_find_remaining_edges(blocks, exact_threshold))
    )
    sizes = rows.groupBy("doc_id").agg(
        F.max("size").alias("n_shingles"), count("*").alias("n_rows")
    )
    return _with_root(sizes, groups, "component_id").select(
        "doc_id", "n_shingles", "component_id", "n_rows"
    )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the row with the smallest ID in each group from `find_jaccard_groups`, preserving all columns.

    Ties are broken by the smallest text. Rows with a null ID belong to no group and are always kept.
    """
    duplicates = groups.filter("doc_id <> component_id OR n_rows > 1")
    duplicates = materialize(
        duplicates.selectExpr("doc_id", "doc_id = component_id AS stays"), "affected"
    )
    joined = join_decisions(docs, {"doc_id": col("doc_id")}, duplicates)
    deduplicated = joined.filter("stays IS NULL").select("row")
    if not duplicates.filter("stays").isEmpty():
        first_row = min_by("row", struct("row.text", to_json("row")))
        deduplicated = deduplicated.union(
            joined.filter("stays").groupBy("doc_id").agg(first_row).drop("doc_id")
        )
    return deduplicated.select("row.*")


def compute_overlaps(left: Block, right: Block) -> np.ndarray:
    """Compute one tile of the product: the total weight of shared columns for each pair of left and right rows."""
    height, width = len(left.rows), len(right.rows)
    left_rows, left_columns, left_offsets = left.by_column
    right_rows, right_columns, right_offsets = right.by_column
    _, left_indices, right_indices = np.intersect1d(
        left_columns["column"], right_columns["column"], return_indices=True
    )
    weights = left_columns["weight"][left_indices]
    # float32 represents integers exactly up to 2 ** 24.
    dtype = np.float32 if weights.sum() <= 1 << 24 else np.float64
    left_counts = np.diff(left_offsets)[left_indices]
    right_counts = np.diff(right_offsets)[right_indices]
    is_dense = left_counts * right_counts * _DENSE_FACTOR > height * width

    tile = np.zeros((height, width))
    for chunk in _chunk_columns(np.flatnonzero(is_dense)):
        left_dense = np.zeros((height, len(chunk)), dtype)
        right_dense = np.zeros((len(chunk), width), dtype)
        left_dense[
            left_rows[
                span_indices(left_offsets[left_indices[chunk]], left_counts[chunk])
            ],
            lengths_to_run_ids(left_counts[chunk]),
        ] = 1
        right_dense[
            lengths_to_run_ids(right_counts[chunk]),
            right_rows[
                span_indices(right_offsets[right_indices[chunk]], right_counts[chunk])
            ],
        ] = 1
        tile += (left_dense * weights[chunk].astype(dtype)) @ right_dense
    for chunk in _chunk_columns(np.flatnonzero(~is_dense)):
        columns = np.repeat(chunk, left_counts[chunk])
        cell_rows = np.repeat(
            left_rows[
                span_indices(left_offsets[left_indices[chunk]], left_counts[chunk])
            ],
            right_counts[columns],
        )
        cell_cols = right_rows[
            span_indices(right_offsets[right_indices[columns]], right_counts[columns])
        ]
        partial_overlaps = np.bincount(
            cell_rows * width + cell_cols,
            np.repeat(weights[columns], right_counts[columns]),
            tile.size,
        )
        tile += partial_overlaps.reshape(tile.shape)
    return tile


def _chunk_columns(columns: np.ndarray) -> Iterator[np.ndarray]:
    return (
        columns[start : start + _COLUMN_CHUNK_SIZE]
        for start in range(0, len(columns), _COLUMN_CHUNK_SIZE)
    )


def _find_tile_edges(left: Block, right: Block, threshold: Fraction) -> pa.RecordBatch:
    """Return star edges that connect the row pairs in a tile that meet the Jaccard threshold.

    Sets of sizes a and b meet threshold t if and only if they share at least (a + b) * t / (1 + t) elements.
    """
    numerator, denominator = threshold.as_integer_ratio()
    scaled_min_overlap = np.add.outer(left.rows["size"], right.rows["size"]) * numerator
    left_indices, right_indices = np.nonzero(
        compute_overlaps(left, right).astype(np.int64) * (numerator + denominator)
        >= scaled_min_overlap
    )
    return to_star_edges(
        left.rows["node"][left_indices], right.rows["node"][right_indices]
    )


def _as_block(batch: pa.RecordBatch) -> Block:
    entries, lengths = from_blobs(batch["entries"], ENTRY_DTYPE)
    return Block(
        np.rec.fromarrays(
            [batch["node"].to_numpy(), batch["size"].to_numpy(), lengths], _ROW_DTYPE
        ),
        entries,
    )


def _with_root(rows: DataFrame, groups: DataFrame, name: str) -> DataFrame:
    joined = rows.join(groups.withColumnRenamed("child", "doc_id"), "doc_id", "left")
    return joined.withColumn(name, coalesce("parent", "doc_id")).drop("parent")


def _range_sort(rows: DataFrame, *sort_cols: str) -> DataFrame:
    """Range-partition and sort by all of `sort_cols`, so that a skewed leading key is spread across tasks."""
    return rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)


def _diagonal_links(rows: DataFrame, threshold: Fraction, load: int) -> DataFrame:
    """Find edges in the diagonal tiles after blocking rows by each of their MinHash keys.

    Each key splits a large group into different blocks, so the blocks overlap and connect the group across keys.
    """

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(
            _as_block, rebatch_by_weight(batches, "load", load, together="key")
        ):
            yield _find_tile_edges(block, block, threshold)

    keyed = rows.selectExpr(
        "doc_id AS node", "size", "entries", "load", "explode(keys) AS key"
    )
    return _range_sort(
        keyed.withColumn("place", xxhash64("key", "node")), "key", "place"
    ).mapInArrow(find_edges, LINK)


def _blocks_by_group(rows: DataFrame, load: int) -> DataFrame:
    """Pack rows into blocks by MinHash key and group, returning one row per `block`.

    `sole_node` is set if the block contains a single group, and `lists` holds its rare (prefix-filter) columns.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _assign_blocks(batch, load // 32)
            for batch in rebatch_by_weight(batches, "load", load, together="key")
        )

    keyed = rows.withColumn("key", col("keys")[0]).drop("keys")
    blocks = _range_sort(keyed, "key", "node", "doc_id").mapInArrow(
        build_blocks, _BLOCKS_SCHEMA
    )
    return blocks.withColumn("block", monotonically_increasing_id())


def _assign_blocks(batch: pa.RecordBatch, min_dedicated_load: int) -> pa.RecordBatch:
    """Within each key, assign each large group to a dedicated block and all small groups to one shared block."""
    keys = batch["key"].to_numpy()
    group_offsets = find_run_offsets(keys, batch["node"].to_numpy())
    is_large = (
        np.add.reduceat(batch["load"].to_numpy(), group_offsets[:-1])
        >= min_dedicated_load
    )
    block_labels = np.repeat(
        np.where(is_large, group_offsets[:-1], -1), np.diff(group_offsets)
    )
    order = np.lexsort((block_labels, keys))
    batch = batch.take(order)
    block_offsets = find_run_offsets(keys[order], block_labels[order])
    combined_block = _as_block(batch)
    starts = block_offsets[:-1]
    rows = combined_block.rows
    entries = combined_block.entries

    probe_lengths = batch["probed"].to_numpy()
    entry_offsets = lengths_to_offsets(rows["length"])
    block_ids = np.repeat(lengths_to_run_ids(np.diff(block_offsets)), probe_lengths)
    column_ids = entries["column"][span_indices(entry_offsets[:-1], probe_lengths)]
    is_indexed = span_indices(0, probe_lengths) < np.repeat(
        batch["indexed"].to_numpy(), probe_lengths
    )
    order = np.lexsort((~is_indexed, column_ids, block_ids))
    distinct_indices = order[find_run_offsets(block_ids[order], column_ids[order])[:-1]]
    postings = pa.StructArray.from_arrays(
        [column_ids[distinct_indices], is_indexed[distinct_indices]],
        ["list", "indexed"],
    )
    return pa.record_batch(
        {
            "rows": to_blobs(rows, block_offsets),
            "entries": to_blobs(entries, entry_offsets[block_offsets]),
            "sole_node": pa.array(
                rows["node"][starts],
                mask=rows["node"][starts] != rows["node"][block_offsets[1:] - 1],
            ),
            "smallest": np.minimum.reduceat(rows["size"], starts),
            "largest": np.maximum.reduceat(rows["size"], starts),
            "lists": pa.ListArray.from_arrays(
                find_run_offsets(block_ids[distinct_indices]).astype(np.int32), postings
            ),
        }
    )


def _find_remaining_edges(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    """Find edges between groups by multiplying every tile that could contain one."""
    numerator, denominator = threshold.as_integer_ratio()
    side = expr(
        "IF(sole_node IS NULL, xxhash64('mixed', block), xxhash64(sole_node)) AS side"
    )
    off_diagonal_tiles = (
        generate_candidate_pairs(
            blocks.select("block", side, "smallest", "largest", inline("lists"))
        )
        .filter(
            f"one.smallest <= other.largest AND one.largest * {denominator} >= other.smallest * {numerator}"
        )
        .selectExpr(
            "least(one.block, other.block) AS one",
            "greatest(one.block, other.block) AS other",
        )
    )
    diagonal_tiles = blocks.filter("sole_node IS NULL").select("block", "block")
    tiles = materialize(off_diagonal_tiles.union(diagonal_tiles).distinct(), "tiles")
    required_blocks = (
        tiles.withColumn(
            "square",
            expr(
                f"xxhash64(one DIV {_TILE_GROUP_WIDTH}, other DIV {_TILE_GROUP_WIDTH})"
            ),
        )
        .selectExpr("square", "stack(2, one, other, other, NULL) AS (block, partner)")
        .groupBy("square", "block")
        .agg(collect_list("partner").alias("partners"))
    )
    joined = salted_join(
        required_blocks, blocks.select("block", "rows", "entries"), ["block"]
    )
    return joined.groupBy("square").applyInArrow(
        lambda tile_group: _find_tile_group_edges(tile_group, threshold), LINK
    )


def _find_tile_group_edges(tile_group: pa.Table, threshold: Fraction) -> pa.Table:
    """Find edges between each `block` and its `partners`, all of which must be present in `tile_group`."""
    block_ids = tile_group["block"].to_pylist()
    blocks = {
        block_id: Block(
            np.frombuffer(rows.as_buffer(), _ROW_DTYPE),
            np.frombuffer(entries.as_buffer(), ENTRY_DTYPE),
        )
        for block_id, rows, entries in zip(
            block_ids, tile_group["rows"], tile_group["entries"]
        )
    }
    tiles = (
        (left_id, right_id)
        for left_id, partners in zip(block_ids, tile_group["partners"].to_pylist())
        for right_id in partners
    )
    edges = pa.concat_batches(
        [
            _find_tile_edges(blocks[left_id], blocks[right_id], threshold)
            for left_id, right_id in tiles
        ]
    )
    return pa.table(
        to_star_edges(edges["child"].to_numpy(), edges["parent"].to_numpy())
    )
