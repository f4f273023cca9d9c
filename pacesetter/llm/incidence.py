"""Build the sparse incidence matrix of documents by word n-grams, pruned for a similarity join.

The matrix is partitioned along both axes. A row block is a batch of documents, and a column block is a hash
partition of the n-grams. Each row block scatters its entries to the column blocks and receives back the columns
shared by multiple documents. Three optimizations shrink the matrix without affecting the join result:

- A column with a single document contributes to no intersection, so it only counts toward that document's size.
- Columns with the same documents are merged into one weighted column, so a shared passage takes one entry.
- A row with too few shared n-grams for its size cannot reach the threshold, so its entries are dropped.

A row block sends each n-gram once, with an *owner* ID that identifies the set of its documents containing the
n-gram. Even an n-gram found in a third of all documents therefore adds only one entry per row block to its column
block. Each row block's metadata (the `roster` column) maps owner IDs back to documents.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pacesetter.llm.arrays import (
    rebatch_by_weight,
    lengths_to_offsets,
    from_blobs,
    splitmix64,
    find_run_offsets,
    lengths_to_run_ids,
    span_indices,
    split_words,
    to_blobs,
)
from pacesetter.llm.columns import byte_size, null_to_empty
from pacesetter.session import get_shuffle_partitions

# An entry in a pruned row: a merged column ID and the number of n-grams it represents.
ENTRY_DTYPE = np.dtype([("column", "<i8"), ("weight", "<i4")])

_REPLY_DTYPE = np.dtype(
    [("owner", "<i4"), ("column", "<i8"), ("weight", "<i4"), ("documents", "<i8")]
)

# A row block's entries for one column block. Its `roster` is a separate message, routed via an arbitrary column block.
_SCATTER_SCHEMA = "target INT, origin BIGINT, grams BINARY, owners BINARY, counts BINARY, roster BINARY"
_REPLY_SCHEMA = "origin BIGINT, replies BINARY, roster BINARY"
_ROWS_SCHEMA = "doc_id BIGINT, size BIGINT, entries BINARY, probed BIGINT, indexed BIGINT, keys ARRAY<BIGINT>"

# Per-row overhead added to the text size, to bound the number of documents in a row block.
_ROW_BYTES = 64

_SLICE_BYTES = 1 << 20
_NUM_MINHASHES = 2


def build_incidence_rows(
    docs: DataFrame, n: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Build one matrix row per document with a non-null ID.

    `size` is the number of distinct n-grams, and `entries` are sorted by ascending document frequency. `probed` and
    `indexed` are prefix-filter lengths: two documents that meet the threshold share a column within the first
    `probed` entries of both and the first `indexed` entries of the smaller. `keys` are weighted MinHashes of the
    entries selected by `_flag_frequent_entries`, and tend to match for similar documents.
    """
    texts = docs.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"),
        null_to_empty("text").alias("text"),
        (byte_size("text") + _ROW_BYTES).alias("bytes"),
    )
    total_bytes = texts.agg(F.sum("bytes")).first()[0] or 0
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    num_column_blocks = num_partitions * (
        total_bytes // (num_partitions * block_bytes) + 1
    )

    def scatter_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_index, block in enumerate(
            rebatch_by_weight(batches, "bytes", block_bytes)
        ):
            yield _scatter(
                block,
                (TaskContext.get().partitionId() << 32) + block_index,
                n,
                num_column_blocks,
            )

    # Sort so that a retried task produces the same row blocks and its messages stay consistent across attempts.
    scattered = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        scatter_partition, _SCATTER_SCHEMA
    )
    # Column blocks are few and equally sized, so round-robin assignment avoids the skew of hash partitioning.
    replies = (
        scattered.repartitionById(num_partitions, "target")
        .groupBy("target")
        .applyInArrow(_build_replies, _REPLY_SCHEMA)
    )
    return replies.groupBy("origin").applyInArrow(
        lambda messages: _gather(messages, threshold), _ROWS_SCHEMA
    )


def hash_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams and the count per text.

    A text with at least one but fewer than `n` words yields a single n-gram.
    """
    words = split_words(pc.ascii_lower(texts))
    starts = lengths_to_offsets(words.counts + n - 1)
    padded = np.zeros(starts[-1] + n - 1, np.uint64)
    padded[span_indices(starts[:-1], words.counts)] = words.hashes()
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(n):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[offset : offset + len(hashes)]
    counts = np.maximum(words.counts - n + 1, words.counts > 0)
    return splitmix64(hashes[span_indices(starts[:-1], counts)]), counts


def _distinct_cells(block: pa.RecordBatch, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash and row index of each distinct cell in a row block, sorted by n-gram and then row.

    Tokenized words use many times the memory of the raw text until hashed, so the block is processed in slices.
    """
    ngrams, counts = zip(
        *(
            hash_ngrams(batch["text"], n)
            for batch in rebatch_by_weight([block], "bytes", _SLICE_BYTES)
        )
    )
    ngrams = np.concatenate(ngrams)
    rows = np.repeat(np.arange(len(block), dtype=np.int32), np.concatenate(counts))
    rows = rows[np.argsort(ngrams)]
    ngrams.sort()
    cells = np.zeros(len(ngrams), np.int64)
    np.cumsum(ngrams[1:] != ngrams[:-1], out=cells[1:])
    cells <<= 32
    cells |= rows
    cells.sort()
    distinct_indices = find_run_offsets(cells)[:-1]
    return ngrams[distinct_indices], cells.astype(np.int32)[distinct_indices]


def _build_columns(
    block: pa.RecordBatch, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Return a row block's distinct n-grams, their owner IDs and document counts, and the serialized block metadata.

    Owner IDs below `len(block)` identify single documents, and the rest identify sets of documents.
    """
    ngrams, rows = _distinct_cells(block, n)
    offsets = find_run_offsets(ngrams)
    ngrams = ngrams[offsets[:-1]]
    starts = offsets[:-1]
    counts = np.diff(offsets).astype(np.int32)

    shared = np.flatnonzero(counts > 1)
    set_hashes = np.add.reduceat(
        splitmix64(rows[span_indices(starts[shared], counts[shared])]),
        lengths_to_offsets(counts[shared])[:-1],
    )
    _, first_indices, set_ids = np.unique(
        set_hashes, return_index=True, return_inverse=True
    )
    owners = rows[starts]
    representatives = shared[first_indices]
    owners[shared] = len(block) + set_ids
    metadata = io.BytesIO()
    np.savez(
        metadata,
        doc_ids=block["doc_id"].to_numpy(),
        sizes=np.bincount(rows, minlength=len(block)),
        members=np.concatenate(
            [
                np.arange(len(block)),
                rows[span_indices(starts[representatives], counts[representatives])],
            ]
        ).astype(np.int32),
        member_counts=np.concatenate(
            [np.ones(len(block), np.int64), counts[representatives]]
        ),
    )
    return ngrams, owners, counts, metadata.getvalue()


def _scatter(
    block: pa.RecordBatch, origin: int, n: int, num_column_blocks: int
) -> pa.RecordBatch:
    """Split a row block into one message per target column block, plus one message for its metadata."""
    ngrams, owners, counts, metadata = _build_columns(block, n)
    targets = (ngrams % np.uint64(num_column_blocks)).view(np.int64)
    # Sort by owner within each target, since runs of the same owner compress well in the shuffle.
    order = np.argsort(targets << 32 | owners)
    target_offsets = find_run_offsets(targets[order])
    message_offsets = np.append(target_offsets, target_offsets[-1])
    metadata_target = int(splitmix64(np.array([origin]))[0]) % num_column_blocks
    return pa.record_batch(
        {
            "target": np.append(
                targets[order[target_offsets[:-1]]], metadata_target
            ).astype(np.int32),
            "origin": np.full(len(target_offsets), origin),
            "grams": to_blobs(ngrams[order], message_offsets),
            "owners": to_blobs(owners[order], message_offsets),
            "counts": to_blobs(counts[order], message_offsets),
            "roster": pa.concat_arrays(
                [pa.nulls(len(target_offsets) - 1, pa.binary()), pa.array([metadata])]
            ),
        }
    )


def _build_replies(messages: pa.Table) -> pa.Table:
    """Build a column block's replies and forward the row block metadata routed through it."""
    metadata = (
        messages.select(["origin", "grams", "roster"])
        .drop_null()
        .rename_columns({"grams": "replies"})
    )
    return pa.concat_tables([_merge_columns(messages).cast(metadata.schema), metadata])


def _merge_columns(messages: pa.Table) -> pa.Table:
    """Merge shared columns that have the same owners, and return them grouped by row block.

    A merged column's ID is a hash of its owners, so it is consistent across column blocks.
    """
    ngrams, lengths = from_blobs(messages["grams"], np.uint64)
    owners, counts = (
        from_blobs(messages[name], np.int32)[0] for name in ("owners", "counts")
    )
    origins = np.repeat(messages["origin"].to_numpy(), lengths)

    order = np.argsort(ngrams)
    offsets = find_run_offsets(ngrams[order])
    doc_freqs = np.add.reduceat(counts[order], offsets[:-1], dtype=np.int64)
    shared = np.flatnonzero(doc_freqs > 1)
    owner_counts = np.diff(offsets)[shared]
    order = order[span_indices(offsets[shared], owner_counts)]
    starts = lengths_to_offsets(owner_counts)[:-1]
    column_ids = np.add.reduceat(
        splitmix64(splitmix64(origins[order]) + owners[order].astype(np.uint64)), starts
    ).view(np.int64)
    column_ids, first_indices, weights = np.unique(
        column_ids, return_index=True, return_counts=True
    )

    cells = order[span_indices(starts[first_indices], owner_counts[first_indices])]
    column_indices = lengths_to_run_ids(owner_counts[first_indices])
    origin_order = np.argsort(origins[cells])
    cells = cells[origin_order]
    column_indices = column_indices[origin_order]
    merged_doc_freqs = doc_freqs[shared[first_indices]]
    replies = np.rec.fromarrays(
        [
            owners[cells],
            column_ids[column_indices],
            weights[column_indices],
            merged_doc_freqs[column_indices],
        ],
        _REPLY_DTYPE,
    )
    origin_offsets = find_run_offsets(origins[cells])
    null_metadata = pa.nulls(len(origin_offsets) - 1, pa.binary())
    return pa.table(
        {
            "origin": origins[cells[origin_offsets[:-1]]],
            "replies": to_blobs(replies, origin_offsets),
            "roster": null_metadata,
        }
    )


def _gather(messages: pa.Table, threshold: Fraction) -> pa.Table:
    """Assemble a row block's pruned rows from its metadata and the replies of all column blocks."""
    metadata = np.load(io.BytesIO(messages["roster"].drop_null()[0].as_py()))
    sizes = metadata["sizes"]
    members = metadata["members"]
    member_owners = lengths_to_run_ids(metadata["member_counts"])
    num_owners, (numerator, denominator) = (
        len(metadata["member_counts"]),
        threshold.as_integer_ratio(),
    )

    replies = from_blobs(messages["replies"], _REPLY_DTYPE)[0]
    replies = replies[np.lexsort((replies["column"], replies["documents"]))]
    starts = find_run_offsets(replies["column"])[:-1]
    columns = replies["column"][starts]
    owners = replies["owner"][starts]
    weights = np.add.reduceat(replies["weight"], starts)

    shared_counts = np.bincount(
        members, np.bincount(owners, weights, num_owners)[member_owners], len(sizes)
    ).astype(np.int64)
    is_candidate = (shared_counts * denominator >= sizes * numerator)[members]
    members = members[is_candidate]
    member_counts = np.bincount(member_owners[is_candidate], minlength=num_owners)
    rows = members[
        span_indices(lengths_to_offsets(member_counts)[owners], member_counts[owners])
    ].astype(np.int64)
    cells = np.sort(rows << 32 | lengths_to_run_ids(member_counts[owners]))
    rows = cells >> 32
    entries = np.rec.fromarrays([columns, weights], ENTRY_DTYPE)[cells & 0xFFFFFFFF]

    row_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(sizes)))
    cumulative_weights = lengths_to_offsets(entries["weight"])
    # Upper bound on a row's overlap with another row if this is the first entry they share.
    max_overlap = cumulative_weights[row_offsets[rows + 1]] - cumulative_weights[:-1]
    is_frequent = _flag_frequent_entries(
        replies["documents"][starts][cells & 0xFFFFFFFF],
        cumulative_weights,
        row_offsets,
    )
    return pa.table(
        {
            "doc_id": metadata["doc_ids"],
            "size": sizes,
            "entries": to_blobs(entries, row_offsets),
            "probed": np.bincount(
                rows[max_overlap * denominator >= sizes[rows] * numerator],
                minlength=len(sizes),
            ),
            "indexed": np.bincount(
                rows[
                    max_overlap * (numerator + denominator)
                    >= sizes[rows] * 2 * numerator
                ],
                minlength=len(sizes),
            ),
            "keys": _weighted_minhashes(
                entries[is_frequent], lengths_to_offsets(is_frequent)[row_offsets]
            ),
        }
    )


def _flag_frequent_entries(
    documents: np.ndarray, cumulative_weights: np.ndarray, row_offsets: np.ndarray
) -> np.ndarray:
    """Flag entries whose document frequency is at least half the median over their row's shared n-grams.

    The same edits recur in large groups of near-duplicates. Keys derived from those edits would fragment a group
    into many tiny blocks, and nearly every pair of those blocks would need to be multiplied as a tile.
    """
    median_indices = (
        np.searchsorted(
            cumulative_weights,
            (cumulative_weights[row_offsets[:-1]] + cumulative_weights[row_offsets[1:]])
            // 2,
            "right",
        )
        - 1
    )
    return 2 * documents >= documents[np.repeat(median_indices, np.diff(row_offsets))]


def _weighted_minhashes(entries: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Compute each row's weighted MinHashes as minima of per-column exponential samples, with weight as the rate."""
    minhashes = np.zeros((len(row_offsets) - 1, _NUM_MINHASHES))
    nonempty_rows = np.flatnonzero(np.diff(row_offsets))
    hashes = entries["column"]
    for i in range(_NUM_MINHASHES):
        hashes = splitmix64(hashes)
        samples = -np.log(((hashes >> 11) + 1) / 2**53) / entries["weight"]
        minhashes[nonempty_rows, i] = np.minimum.reduceat(
            samples, row_offsets[nonempty_rows]
        )
    return pa.ListArray.from_arrays(
        np.arange(0, minhashes.size + 1, _NUM_MINHASHES, dtype=np.int32),
        minhashes.ravel().view(np.int64),
    )
