"""Exact BM25 search over an inverted index sharded by document.

Document frequencies and the mean document length are computed over the whole corpus. A query consists of all terms
in a document. Each query runs on every shard and the hits are merged, so rankings don't depend on shard boundaries.
Almost any two texts share a word, so the cost scales with the number of queries times the number of documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from pacesetter.llm.arrays import (
    WordBatch,
    lengths_to_offsets,
    from_blobs,
    find_run_offsets,
    lengths_to_run_ids,
    to_blobs,
)
from pacesetter.llm.scoring import (
    BLOCK_QUERIES,
    Candidates,
    Queries,
    as_postings,
    best_hits,
    best_of,
)
from pacesetter.llm.tables import settle
from pacesetter.session import session_settings

# Standard BM25 parameters for term frequency saturation and document length normalization.
K1, B = 1.2, 0.75

# Weights are quantized to integer multiples of this, so sums are exact in any order and tied scores stay tied.
_SCORE_RESOLUTION = 2.0**-28

# `terms` holds term hashes and `spread` their document frequencies (posting list lengths) within the shard.
# Each posting is a document index in `docs` and a term frequency in `frequency`.
_ARRAY_FIELDS = ("terms", "spread", "docs", "frequency", "lengths", "digests")
SHARD_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "n_docs": pa.int64(),
        "n_words": pa.int64(),
        **dict.fromkeys(_ARRAY_FIELDS, pa.binary()),
    }
)

# Each task writes many shards. By default, Parquet would buffer 100 of them before its first size check.
_WRITE_SETTINGS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "spark.sql.parquet.compression.codec": "zstd",
}

# Files are neither split nor combined, so tasks get the same number of them. Each task receives one shard at a
# time, and each search cleans up its shuffle files before the next one starts.
_SEARCH_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1g",
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

Shard = dict[str, np.ndarray]


def index_shard(shard_id: int, words: WordBatch, digests: np.ndarray) -> pa.RecordBatch:
    """Index a batch of documents as one `SHARD_SCHEMA` row, using their lowercased words as terms."""
    normalized_vocab = pc.utf8_lower(pc.utf8_trim(words.vocabulary, " \n.,"))
    hashes = (
        words._replace(vocabulary=normalized_vocab).vocabulary_hashes().view(np.int64)
    )
    terms, term_ids = np.unique(hashes, return_inverse=True)
    postings, term_freq = np.unique(
        term_ids[words.codes] << 32 | lengths_to_run_ids(words.counts),
        return_counts=True,
    )
    doc_freq = np.bincount(postings >> 32, minlength=len(terms))
    arrays = (
        terms,
        *map(_downcast_counts, (doc_freq, postings & 0xFFFFFFFF, term_freq)),
        words.counts,
        digests,
    )
    return _serialize_shard(shard_id, dict(zip(_ARRAY_FIELDS, arrays)))


class Bm25Index:
    """BM25 index over persisted `SHARD_SCHEMA` rows. Documents are numbered from 0 across shards, in shard order."""

    def __init__(self, shards: DataFrame):
        sizes = sorted(shards.select("shard", "n_docs", "n_words").collect())
        doc_offsets = lengths_to_offsets([row.n_docs for row in sizes]).tolist()
        self.size = doc_offsets[-1]
        self._shards = shards
        self._context = shards.sparkSession.sparkContext
        self._firsts = {row.shard: offset for row, offset in zip(sizes, doc_offsets)}
        self._mean_length = max(
            sum(row.n_words for row in sizes) / max(self.size, 1), 1
        )

        def emit_doc_freqs(
            partition: Iterator[tuple[int, Shard]],
        ) -> Iterator[pa.RecordBatch]:
            for _, shard in partition:
                yield pa.record_batch(
                    {"term": shard["terms"], "spread": shard["spread"].astype(np.int32)}
                )

        shard_doc_freqs = self._scan(
            emit_doc_freqs, "term BIGINT, spread INT", "terms", "spread"
        )
        doc_freqs = shard_doc_freqs.groupBy("term").agg(F.sum("spread").alias("spread"))
        with session_settings(shards.sparkSession, _SEARCH_SETTINGS):
            self._spread = settle(doc_freqs.where("spread > 1"), "terms")

    def neighbours(
        self, seeds: np.ndarray, is_unused: np.ndarray, top_k: int
    ) -> list[np.ndarray]:
        """Return the `top_k` best unused documents that share a term with each seed, excluding its exact duplicates.

        Results are ordered by descending score, then by document number. A list shorter than `top_k` is exhaustive.
        """
        with session_settings(self._shards.sparkSession, _SEARCH_SETTINGS):
            results = self._search(self._queries(seeds), is_unused, top_k)
        return [
            np.frombuffer(results.get(query_id, b""), np.int64)
            for query_id in range(len(seeds))
        ]

    def keep_only(self, doc_mask: np.ndarray) -> None:
        """Prune documents outside `doc_mask` so they can no longer be seeds or hits. Scores are unaffected."""

        def prune_shards(
            partition: Iterator[tuple[int, Shard]],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_shard(offset, _filter_postings(shard, doc_mask[offset:]))
                for offset, shard in partition
            )

        with session_settings(
            self._shards.sparkSession, _SEARCH_SETTINGS | _WRITE_SETTINGS
        ):
            self._shards = settle(
                self._scan(
                    prune_shards, from_arrow_schema(SHARD_SCHEMA), *_ARRAY_FIELDS
                ),
                "index",
            )
        self._firsts = {offset: offset for offset in self._firsts.values()}

    def _search(
        self, queries: Queries, is_unused: np.ndarray, top_k: int
    ) -> dict[int, bytes]:
        broadcast = self._context.broadcast((queries, is_unused))
        mean_length = self._mean_length

        def search_partition(
            partition: Iterator[tuple[int, Shard]],
        ) -> Iterator[pa.RecordBatch]:
            queries, is_unused = broadcast.value
            shards = (
                _build_candidates(shard, offset, is_unused, queries, mean_length)
                for offset, shard in partition
            )
            hits = best_hits(queries, shards, top_k)
            block_ids, hits[:, 0] = np.divmod(hits[:, 0], BLOCK_QUERIES)
            bounds = find_run_offsets(block_ids)
            yield pa.record_batch(
                {
                    "block": block_ids[bounds[:-1]],
                    "hits": to_blobs(hits.reshape(-1), 3 * bounds),
                }
            )

        def merge_hits(block_hits: pa.Table) -> pa.Table:
            query_ids, doc_ids, _ = best_of(
                [from_blobs(block_hits["hits"], np.int64)[0].reshape(-1, 3)], top_k
            ).T
            bounds = find_run_offsets(query_ids)
            global_query_ids = (
                block_hits["block"][0].as_py() * BLOCK_QUERIES + query_ids[bounds[:-1]]
            )
            return pa.table(
                {"query": global_query_ids, "docs": to_blobs(doc_ids, bounds)}
            )

        hits = self._scan(search_partition, "block BIGINT, hits BINARY", *_ARRAY_FIELDS)
        merged = dict(
            hits.groupBy("block")
            .applyInArrow(merge_hits, "query BIGINT, docs BINARY")
            .collect()
        )
        broadcast.destroy()
        return merged

    def _queries(self, seeds: np.ndarray) -> Queries:
        """Build a query for each seed, dictionary-encoding its terms on the executors.

        Terms that appear in no other document are dropped because they can't contribute to any score.
        """
        terms, doc_freq = self._shared_terms(seeds)
        broadcast = self._context.broadcast(terms)

        def encode_queries(
            partition: Iterator[tuple[int, Shard]],
        ) -> Iterator[pa.RecordBatch]:
            for offset, shard in partition:
                query_ids, doc_to_seed = _locate_seeds(shard, offset, seeds)
                term_ids, seed_idx = _seed_postings(shard, doc_to_seed)
                codes = _lookup_sorted(
                    broadcast.value, shard["terms"][term_ids]
                ).astype(np.int32)
                codes, seed_idx = codes[codes >= 0], seed_idx[codes >= 0]
                blobs = to_blobs(
                    codes[np.argsort(seed_idx)],
                    lengths_to_offsets(np.bincount(seed_idx, minlength=len(query_ids))),
                )
                yield pa.record_batch(
                    {
                        "query": query_ids,
                        "digest": shard["digests"][seeds[query_ids] - offset],
                        "own": blobs,
                    }
                )

        encoded = self._scan(
            encode_queries,
            "query BIGINT, digest BIGINT, own BINARY",
            "terms",
            "spread",
            "docs",
            "digests",
        )
        _, digests, blobs = zip(*sorted(encoded.collect()))
        broadcast.destroy()
        codes = np.frombuffer(b"".join(blobs), np.int32)
        idf = np.log1p((self.size - doc_freq + 0.5) / (doc_freq + 0.5))
        return Queries(
            terms,
            idf,
            codes,
            lengths_to_offsets(list(map(len, blobs))) // codes.itemsize,
            np.array(digests),
        )

    def _shared_terms(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted seed terms that appear in more than one document, and their document frequencies."""

        def emit_seed_terms(
            partition: Iterator[tuple[int, Shard]],
        ) -> Iterator[pa.RecordBatch]:
            for offset, shard in partition:
                _, doc_to_seed = _locate_seeds(shard, offset, seeds)
                term_ids, _ = _seed_postings(shard, doc_to_seed)
                yield pa.record_batch(
                    {"term": shard["terms"][term_ids[find_run_offsets(term_ids)[:-1]]]}
                )

        seed_terms = self._scan(
            emit_seed_terms, "term BIGINT", "terms", "spread", "docs", "digests"
        ).distinct()
        doc_freqs = (
            self._spread.join(seed_terms.hint("shuffle_hash"), "term", "left_semi")
            .toArrow()
            .sort_by("term")
        )
        return doc_freqs["term"].to_numpy(), doc_freqs["spread"].to_numpy()

    def _scan(
        self, func: Callable, schema: str | StructType, *fields: str
    ) -> DataFrame:
        """Stream the shards through `func`, one task per core, as (document offset, requested arrays) pairs."""
        doc_offsets = self._firsts

        def deserialize_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[tuple[int, Shard]]:
            for batch in batches:
                for row, shard_id in enumerate(batch["shard"].to_pylist()):
                    arrays = {
                        field: np.load(BytesIO(batch[field][row].as_py()))
                        for field in fields
                    }
                    yield doc_offsets[shard_id], arrays
                pa.default_memory_pool().release_unused()

        shards = self._shards.select("shard", *fields).coalesce(
            self._context.defaultParallelism
        )
        return shards.mapInArrow(
            lambda batches: func(deserialize_shards(batches)), schema
        )


def _downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Downcast counts to the smallest signed type that fits, since every search reads the whole index."""
    return counts.astype(np.min_scalar_type(-1 - int(counts.max(initial=0))))


def _serialize_shard(shard_id: int, shard: Shard) -> pa.RecordBatch:
    """Serialize a shard as a `SHARD_SCHEMA` row. Arrays use the NumPy format, which preserves their dtypes."""
    values = [shard_id, len(shard["digests"]), int(shard["lengths"].sum())]
    for field in _ARRAY_FIELDS:
        np.save(buffer := BytesIO(), shard[field])
        values.append(buffer.getvalue())
    return pa.record_batch([[value] for value in values], SHARD_SCHEMA)


def _filter_postings(shard: Shard, doc_mask: np.ndarray) -> Shard:
    """Filter a shard's postings to the documents in `doc_mask`, without renumbering any documents."""
    posting_mask = doc_mask[shard["docs"]]
    doc_freq = np.diff(
        lengths_to_offsets(posting_mask)[lengths_to_offsets(shard["spread"])]
    )
    term_arrays = {
        "terms": shard["terms"][doc_freq > 0],
        "spread": _downcast_counts(doc_freq[doc_freq > 0]),
    }
    return (
        shard
        | term_arrays
        | {field: shard[field][posting_mask] for field in ("docs", "frequency")}
    )


def _locate_seeds(
    shard: Shard, offset: int, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the seeds in this shard, and each document's position among them (-1 for non-seeds)."""
    query_ids = np.flatnonzero(
        (seeds >= offset) & (seeds < offset + len(shard["digests"]))
    )
    doc_to_seed = np.full(len(shard["digests"]), -1)
    doc_to_seed[seeds[query_ids] - offset] = np.arange(len(query_ids))
    return query_ids, doc_to_seed


def _seed_postings(
    shard: Shard, doc_to_seed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard-local term index and seed position for each posting of a seed document."""
    postings = np.flatnonzero((doc_to_seed >= 0)[shard["docs"]])
    return (
        np.searchsorted(np.cumsum(shard["spread"]), postings, "right"),
        doc_to_seed[shard["docs"][postings]],
    )


def _lookup_sorted(sorted_keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_keys`, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, values), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == values, indices, -1)


def _build_candidates(
    shard: Shard,
    offset: int,
    is_unused: np.ndarray,
    queries: Queries,
    mean_length: float,
) -> Candidates:
    """Compute the query terms' BM25 weights for a shard's unused documents. Identical texts share their postings."""
    docs = np.flatnonzero(is_unused[offset : offset + len(shard["digests"])])
    docs = docs[np.argsort(shard["digests"][docs], kind="stable")]
    bounds = find_run_offsets(shard["digests"][docs])
    unique_docs = docs[bounds[:-1]]
    copy_counts = np.diff(bounds)
    text_ids = np.full(len(shard["digests"]), -1)
    text_ids[unique_docs] = np.arange(len(unique_docs))
    codes = np.repeat(
        _lookup_sorted(queries.terms, shard["terms"]).astype(np.int32), shard["spread"]
    )
    matched = np.flatnonzero((codes >= 0) & (text_ids >= 0).take(shard["docs"]))
    codes = codes[matched]
    doc_ids = shard["docs"][matched].astype(np.intp)
    term_freq = shard["frequency"][matched]
    length_norm = K1 * (1 - B + B * shard["lengths"] / mean_length)
    weights = np.ceil(
        queries.rarity.take(codes)
        * term_freq
        * (K1 + 1)
        / (term_freq + length_norm[doc_ids])
        / _SCORE_RESOLUTION
    )
    return Candidates(
        offset + docs,
        copy_counts,
        shard["digests"][unique_docs],
        codes,
        as_postings(text_ids[doc_ids], weights),
    )
