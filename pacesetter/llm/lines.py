"""Remove lines whose template recurs across documents, such as "Posted by <*> on <*> in the forum".

Templates are mined with the fixed-depth parse tree of He et al., "Drain: An Online Log Parsing Approach" (2017).
Each line is routed to a leaf by its token count and leading tokens. It is then merged into the most similar template
in that leaf, replacing differing tokens with wildcards, or starts a new template. Tokens containing a digit are
masked as wildcards up front.

The tree path is the shuffle key, and only token hashes are shuffled. Oversized leaves are salted into partitions
that are clustered independently, and the resulting templates are then merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_set,
    count_distinct,
    expr,
    length,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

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
from pacesetter.llm.columns import byte_size, let, null_to_max, null_to_empty
from pacesetter.llm.links import find_connected_components
from pacesetter.llm.tables import settle, join_decisions
from pacesetter.operators.skew import salted_join
from pacesetter.storage.scratch import materialize

_BATCH_BYTES = 4 << 20
_TOKEN_BYTES = 4
_EPSILON = 1e-9

# `shape` is a hash of all tokens in the line, and `leaf` is a hash of its parse tree path.
_LINE_TYPES = {
    "doc": "BIGINT",
    "digest": "BIGINT",
    "line": "INT",
    "n_tokens": "INT",
    "leaf": "BIGINT",
    "shape": "BIGINT",
    "tokens": "BINARY",
}


def drop_recurring_lines(
    docs: DataFrame,
    min_documents: int = 3,
    keep_first: bool = True,
    depth: int = 2,
    similarity: float = 0.7,
    leaf_tokens: int = 1_000_000,
    long_line_tokens: int = 10,
) -> DataFrame:
    """Remove lines matching recurring templates from `docs` (`doc_id`, `text`), listing them in `dropped_lines`.

    Lines are split on line feeds, numbered from 0 and tokenized into words. Lines without tokens are always kept,
    and retained lines are not modified. Numbers are not masked in mostly numeric lines, which preserves tables.
    The result is independent of the order and partitioning of `docs`.

    Every row is returned, even if all its lines are removed. Null text stays null, and long text is not truncated.
    Rows sharing an id count as one document, as do all rows with a null id, which sort last. Empty input yields
    empty output. An existing `dropped_lines` column is overwritten, and all other columns are preserved.

    Args:
        min_documents: minimum document frequency for dropping a template of short lines, which can match by chance.
        keep_first: whether to keep the lines in the document with the smallest id, so the corpus retains a copy.
        depth: number of leading tokens that all lines of a template must share.
        similarity: minimum fraction of a line's tokens that must match the template at the same position.
        leaf_tokens: token count above which a leaf is split into partitions.
        long_line_tokens: templates with at least this many tokens need only occur in two documents to be dropped.
    """
    join_keys = {"doc": null_to_max("doc_id"), "digest": xxhash64("text")}
    texts = docs.select("doc_id", "text").withColumns(
        {**join_keys, "text": null_to_empty("text"), "bytes": byte_size("text")}
    )
    lines = materialize(
        _extract_lines(
            texts, depth, "doc", "digest", "line", "n_tokens", "leaf", "shape"
        ),
        "lines",
    )
    template_edges = _mine_templates(
        _extract_lines(texts, depth, "leaf", "shape", "tokens"),
        lines,
        similarity,
        leaf_tokens,
    )

    assignments = salted_join(
        lines.drop("leaf"),
        template_edges.withColumnRenamed("child", "shape"),
        ["shape"],
        "left",
    )
    assignments = materialize(
        assignments.selectExpr(
            *join_keys, "line", "n_tokens", "coalesce(parent, shape) AS template"
        ),
        "templates",
    )
    doc_threshold = when(
        F.min("n_tokens") >= long_line_tokens, min(min_documents, 2)
    ).otherwise(min_documents)
    is_recurring = (count_distinct("doc") >= doc_threshold).alias("recurs")
    template_stats = assignments.groupBy("template").agg(
        is_recurring, expr("min(doc) AS first")
    )
    recurring_templates = materialize(
        template_stats.filter("recurs").drop("recurs"), "recurring"
    )
    lines_to_drop = salted_join(assignments, recurring_templates, ["template"]).filter(
        "doc <> first" if keep_first else "true"
    )
    drops_by_doc = lines_to_drop.groupBy(*join_keys).agg(
        sort_array(collect_set("line")).alias("numbers")
    )

    dropped_lines = coalesce("numbers", array().cast("array<int>"))
    columns = {
        name: col("row")[name]
        for name in docs.columns
        if name.lower() != "dropped_lines"
    }
    columns |= {
        "text": _remove_lines(col("row.text"), col("numbers")),
        "dropped_lines": dropped_lines,
    }
    return join_decisions(docs, join_keys, drops_by_doc).select(
        *(column.alias(name) for name, column in columns.items())
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def _extract_lines(texts: DataFrame, depth: int, *columns: str) -> DataFrame:
    """Return `columns` for each line with tokens, deduplicating each batch by shape if `tokens` is requested."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_weight(batches, "bytes", _BATCH_BYTES):
            lines = _compute_line_features(batch, depth).select(columns)
            yield (
                lines.take(np.unique(lines["shape"], return_index=True)[1])
                if "tokens" in columns
                else lines
            )

    return texts.mapInArrow(
        extract_features, ", ".join(f"{name} {_LINE_TYPES[name]}" for name in columns)
    )


def _compute_line_features(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    lines = pc.split_pattern(batch["text"], "\n")
    lines_per_doc = lines.value_lengths().to_numpy()
    words = split_words(lines.flatten())
    nonblank_lines = np.flatnonzero(words.counts)
    token_counts = words.counts[nonblank_lines]
    offsets = lengths_to_offsets(token_counts)
    positions = span_indices(0, token_counts)

    has_digit = pc.match_substring_regex(words.vocabulary, "[0-9]").to_numpy(
        zero_copy_only=False
    )[words.codes]
    is_wildcard = has_digit & np.repeat(
        2 * np.diff(lengths_to_offsets(has_digit)[offsets]) <= token_counts,
        token_counts,
    )
    token_hashes = splitmix64(
        np.where(is_wildcard, 0, words.hashes()) + positions.astype(np.uint64)
    )
    path_hashes = np.add.reduceat(
        np.where(positions < depth, token_hashes, 0), offsets[:-1]
    ) + splitmix64(-token_counts)
    doc_indices = lengths_to_run_ids(lines_per_doc)[nonblank_lines]
    return pa.record_batch(
        {
            "doc": batch["doc"].take(doc_indices),
            "digest": batch["digest"].take(doc_indices),
            "line": span_indices(0, lines_per_doc)[nonblank_lines].astype(np.int32),
            "n_tokens": token_counts.astype(np.int32),
            "leaf": path_hashes.view(np.int64),
            "shape": np.add.reduceat(token_hashes, offsets[:-1]).view(np.int64),
            "tokens": to_blobs(token_hashes.astype(np.uint32), offsets),
        }
    )


def _mine_templates(
    shapes: DataFrame, lines: DataFrame, similarity: float, leaf_tokens: int
) -> DataFrame:
    """Map each shape merged into a template (`child`) to that template's representative shape (`parent`)."""
    partition_counts = lines.groupBy("leaf").agg(
        ceil(F.sum("n_tokens") / leaf_tokens).alias("parts")
    )
    oversized_leaves = materialize(partition_counts.filter("parts > 1"), "crowded")
    salted = salted_join(
        shapes, oversized_leaves, ["leaf"], "left", keys_from=lines
    ).selectExpr(
        "xxhash64(leaf, pmod(shape, parts)) AS part",
        "leaf",
        "shape",
        "tokens",
        "parts IS NOT NULL AS crowded",
    )
    clustered = settle(_cluster_shapes(salted, similarity, leaf_tokens), "parsed")
    edges = clustered.filter("child <> parent").select("child", "parent")
    if oversized_leaves.isEmpty():
        return edges
    representatives = (
        clustered.filter("child = parent")
        .selectExpr("leaf", "child AS shape", "tokens")
        .dropDuplicates(["shape"])
    )
    cross_partition_edges = _cluster_shapes(
        _partition_by_rare_token(materialize(representatives, "founders"), similarity),
        similarity,
        leaf_tokens,
    )
    return find_connected_components(
        edges.union(cross_partition_edges.select("child", "parent"))
    )


def _partition_by_rare_token(
    representatives: DataFrame, similarity: float
) -> DataFrame:
    """Replicate each line to a `part` for each of its rarest tokens, so any sufficiently similar pair shares one."""
    length_expr = f"length(tokens) DIV {_TOKEN_BYTES}"
    token_hash_expr = f"xxhash64(leaf, at, substring(tokens, at * {_TOKEN_BYTES} + 1, {_TOKEN_BYTES}))"
    tokens = representatives.selectExpr(
        "shape",
        f"{length_expr} AS length",
        f"explode(transform(sequence(0, int({length_expr}) - 1), at -> {token_hash_expr})) AS part",
    )
    with_counts = salted_join(tokens, tokens.groupBy("part").count(), ["part"])
    ranked = with_counts.withColumn(
        "rank", row_number().over(Window.partitionBy("shape").orderBy("count", "part"))
    )
    rarest_tokens = ranked.filter(
        f"count > 1 AND rank <= length - ceil(length * {similarity} - {_EPSILON}) + 1"
    )
    return rarest_tokens.join(representatives, "shape").selectExpr(
        "part", "leaf", "shape", "tokens", "false AS crowded"
    )


def _cluster_shapes(
    shapes: DataFrame, similarity: float, leaf_tokens: int
) -> DataFrame:
    """Link the shapes in each `part` to their template representatives.

    Representatives of oversized (`crowded`) leaves are also returned, along with their tokens.
    """

    def cluster_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_weight(
            batches, "bytes", 2 * _TOKEN_BYTES * leaf_tokens, together="part"
        ):
            batch = batch.take(
                find_run_offsets(batch["part"].to_numpy(), batch["shape"].to_numpy())[
                    :-1
                ]
            )
            representatives = assign_templates(
                batch["part"].to_numpy(),
                *from_blobs(batch["tokens"], np.uint32),
                similarity,
            )
            is_merged = representatives != np.arange(len(batch))
            edges = {
                "child": batch["shape"],
                "parent": batch["shape"].take(representatives),
                "leaf": batch["leaf"],
            }
            edges["tokens"] = pc.if_else(is_merged, None, batch["tokens"])
            yield pa.record_batch(edges).filter(pc.or_(is_merged, batch["crowded"]))

    partitioned = (
        shapes.repartition("part")
        .sortWithinPartitions("part", "shape")
        .withColumn("bytes", length("tokens"))
    )
    return partitioned.mapInArrow(
        cluster_partition, "child BIGINT, parent BIGINT, leaf BIGINT, tokens BINARY"
    )


def assign_templates(
    leaves: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, similarity: float
) -> np.ndarray:
    """Cluster lines in order and return, for each line, the index of the first line of its template.

    Lines in the same leaf must be contiguous. Prefix filtering limits comparisons to templates containing one of
    the line's rarest tokens: if k mismatches are allowed, the k + 1 rarest tokens find every possible match.
    """
    representatives = np.arange(len(leaves))
    offsets = lengths_to_offsets(lengths)
    min_matches = np.ceil(lengths * similarity - _EPSILON).astype(np.int64)
    templates: dict[int, np.ndarray] = {}
    inverted_index: dict[int, list[int]] = defaultdict(list)
    for line, rarest_tokens in _rarest_shared_tokens(
        leaves, tokens, lengths, min_matches
    ):
        line_tokens = tokens[offsets[line] : offsets[line + 1]]
        candidates = sorted(
            {
                candidate
                for token in rarest_tokens
                for candidate in inverted_index.get(token, ())
            }
        )
        match_counts = [
            np.count_nonzero(templates[candidate] == line_tokens)
            for candidate in candidates
        ]
        if candidates and max(match_counts) >= min_matches[line]:
            representatives[line] = candidates[np.argmax(match_counts)]
            template = templates[representatives[line]]
            template[template != line_tokens] = -1
        else:
            templates[line] = line_tokens.astype(np.int64)
            for token in rarest_tokens:
                inverted_index[token].append(line)
    return representatives


def _rarest_shared_tokens(
    leaves: np.ndarray, tokens: np.ndarray, lengths: np.ndarray, min_matches: np.ndarray
) -> Iterator[tuple[int, list[int]]]:
    """Yield (line index, rarest shared tokens) for lines sharing enough tokens with their leaf to possibly match."""
    leaf_sizes = np.diff(find_run_offsets(leaves))
    lines = np.flatnonzero(np.repeat(leaf_sizes > 1, leaf_sizes))
    line_ids = np.repeat(lines, lengths[lines])
    leaf_token_keys = (
        lengths_to_run_ids(leaf_sizes)[line_ids] << 32
        | tokens[span_indices(lengths_to_offsets(lengths)[lines], lengths[lines])]
    )
    _, token_ids, counts = np.unique(
        leaf_token_keys, return_inverse=True, return_counts=True
    )
    is_shared = counts[token_ids] > 1
    slack = np.bincount(line_ids[is_shared], minlength=len(leaves)) - min_matches
    is_candidate = is_shared & (slack[line_ids] >= 0)
    line_ids = line_ids[is_candidate]
    token_ids = token_ids[is_candidate]
    token_ids = token_ids[np.lexsort((token_ids, counts[token_ids], line_ids))]
    for start in find_run_offsets(line_ids)[:-1]:
        yield int(line_ids[start]), token_ids[
            start : start + slack[line_ids[start]] + 1
        ].tolist()
