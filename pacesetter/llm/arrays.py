"""NumPy and Arrow helpers for executor-side code."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer with the SplitMix64 step, a well-distributed 64-bit bijection."""
    bits = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths to the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def span_indices(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given spans."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_blobs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each run of an array into a binary value, which Spark can transfer without per-element processing."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def from_blobs(
    blobs: pa.Array | pa.ChunkedArray, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string values into a flat array and the element count of each value."""
    blobs = blobs.cast(pa.large_binary())
    if isinstance(blobs, pa.ChunkedArray):
        blobs = blobs.combine_chunks()
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        blobs.offset : blobs.offset + len(blobs) + 1
    ]
    return (
        np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // np.dtype(dtype).itemsize,
    )


class WordBatch(NamedTuple):
    """Dictionary-encoded words for a batch of texts: flat `codes` into `vocabulary`, and word `counts` per text."""

    codes: np.ndarray
    vocabulary: pa.Array
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return self.vocabulary_hashes()[self.codes]

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a deterministic 64-bit hash of each vocabulary entry."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    counts = np.diff(
        lengths_to_offsets(is_word)[
            lengths_to_offsets(token_lists.value_lengths().to_numpy())
        ]
    )
    return WordBatch(encoded.indices.to_numpy()[is_word], encoded.dictionary, counts)


def rebatch_by_weight(
    batches: Iterable[pa.RecordBatch],
    weight_col: str,
    max_weight: int,
    together: str | None = None,
) -> Iterator[pa.RecordBatch]:
    """Rebatch a task's rows so that `weight_col` sums to at most `max_weight`, except in single-row batches.

    Consecutive rows with the same `together` value are split only if that group alone exceeds the limit. Output
    boundaries depend only on the rows, not on the input batch boundaries.

    Arrow's memory pool retains freed memory, which NumPy can't reuse, and Python workers outlive their tasks. Unused
    memory is therefore released to the OS after each batch is processed.
    """
    pending, pool = None, pa.default_memory_pool()
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        cum_weights = lengths_to_offsets(pending[weight_col].to_numpy())
        start = 0
        group_offsets = (
            find_run_offsets(pending[together].to_numpy())
            if together
            else np.arange(len(cum_weights))
        )
        while cum_weights[-1] - cum_weights[start] > max_weight:
            max_end = max(
                np.searchsorted(cum_weights, cum_weights[start] + max_weight, "right")
                - 1,
                start + 1,
            )
            group_end = group_offsets[
                np.searchsorted(group_offsets, max_end, "right") - 1
            ]
            end = group_end if group_end > start else max_end
            yield pending[start:end]
            pool.release_unused()
            start = end
        pending = pending[start:]
    if pending:
        yield pending
        pool.release_unused()


def with_boundary_keys(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, set[int]]]:
    """Yield each batch with the `key` of the rows just before and after it, to detect groups that span batches."""
    batch, prev_keys = next(batches, None), set()
    while batch is not None:
        next_batch = next(batches, None)
        yield batch, prev_keys | (
            {next_batch["key"][0].as_py()} if next_batch else set()
        )
        batch, prev_keys = next_batch, {batch["key"][-1].as_py()}
