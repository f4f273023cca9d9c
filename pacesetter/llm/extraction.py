"""Extract the main text of web pages by removing boilerplate repeated across pages of the same host.

A host's pages are concatenated into one token stream of words and the tags around each block. A suffix array over
the stream finds long n-grams that occur on multiple distinct pages. Blocks covered by these n-grams are treated as
boilerplate, and the unique text between them is kept.

Repetition alone fails in three cases: ads and comments vary between pages, a host may have only one page, and an
article may quote another. Markup is therefore used as well (see `markup`). Blocks marked up as non-content
(`is_furniture`) are always removed, and body text is removed only if it appears on nearly every page of the host.

A large host is split into chunks, each with its own suffix array. A chunk only emits candidate n-grams, which are
then counted across the whole host, so a notice that appears on just two pages out of a million is still detected.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    count_distinct,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from pacesetter.llm.arrays import (
    rebatch_by_weight,
    lengths_to_offsets,
    splitmix64,
    find_run_offsets,
    lengths_to_run_ids,
    span_indices,
    split_words,
    with_boundary_keys,
)
from pacesetter.llm.columns import byte_size, null_to_empty
from pacesetter.llm.markup import HEADING_TAGS, TextBlock, extract_text_blocks
from pacesetter.llm.ranges import MAX_SIZE_FACTOR, plan_ranges
from pacesetter.llm.tables import settle, join_decisions
from pacesetter.operators.skew import salted_join
from pacesetter.storage.scratch import materialize

# Body text is boilerplate only if it is ubiquitous: on at least this fraction and number of a host's distinct pages.
BOILERPLATE_MIN_SHARE = 0.8
BOILERPLATE_MIN_PAGES = 4

# Probability that a chunk misses a ubiquitous n-gram. A 64-bit hash collision between two n-grams is more likely.
_FALSE_NEGATIVE_RATE = 1e-20

# Tokens per tag, chosen so that a one-word block and its neighbours' tags are long enough to form an n-gram.
_TAG_TOKENS = 2

# Per-row overhead added to the HTML size, to bound the number of pages a task holds.
_ROW_BYTES = 256

_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?([^/?#:]*)"

# One row per content block. `is_open` is true unless the markup identifies the block as body text. Duplicate pages
# share an `identity` (content hash). `runs` holds n-gram hashes, with `start` relative to the block's first word.
_BLOCKS_SCHEMA = (
    "host BIGINT, page BIGINT, identity BIGINT, number BIGINT, slot BIGINT, n_words BIGINT, is_open BOOLEAN, "
    "runs ARRAY<STRUCT<run: BIGINT, start: BIGINT>>"
)


class _Page(NamedTuple):
    key: int
    identity: int
    blocks: list[TextBlock]


def extract_main_text(
    pages: DataFrame, min_run: int = 8, part_bytes: int = 4 << 20
) -> DataFrame:
    """Extract each page's main text, returning `page_id`, `url`, `text` and `repeated_blocks`.

    `text` contains the retained blocks of `html` in page order, one per line, with character references decoded and
    whitespace collapsed. `repeated_blocks` counts the blocks removed for repetition, excluding those marked up as
    non-content. The result does not depend on the order or partitioning of `pages`.

    Null HTML or HTML without main text yields an empty string, and long HTML is not truncated. Pages without a URL
    are grouped as one host. Every row is returned, including those with null or duplicate IDs. Pages that yield the
    same text in isolation count as one page, so duplicates of an article are not mistaken for boilerplate. Empty
    input produces empty output, and other columns are ignored.

    Args:
        min_run: Minimum length of a repeated token sequence, used as the n-gram size.
        part_bytes: Approximate bytes of HTML per suffix array. A task holds at most twice this much at a time.
    """
    if min_run < 1:
        raise ValueError(f"a run must have at least one token, not {min_run}")
    pages = pages.select(
        col("page_id").cast("bigint"), "url", null_to_empty("html").alias("html")
    )
    host_key = xxhash64(lower(regexp_extract(null_to_empty("url"), _HOST_PATTERN, 1)))
    page_key = xxhash64(*pages.columns)
    records = pages.select(
        "html",
        host_key.alias("key"),
        page_key.alias("tie"),
        (byte_size("html") + _ROW_BYTES).alias("size"),
    )
    blocks = settle(_extract_content_blocks(records, min_run, part_bytes), "blocks")

    # Re-parsing a page is cheaper than storing all of its blocks.
    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed_pages = (extract_text_blocks(html.as_py()) for html in batch["html"])
            texts, repeated_counts = zip(
                *map(
                    _remove_boilerplate,
                    parsed_pages,
                    (covers.as_py() or [] for covers in batch["covers"]),
                )
            )
            output_columns = {
                "text": pa.array(texts, pa.string()),
                "repeated_blocks": pa.array(repeated_counts, pa.int64()),
            }
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], **output_columns}
            )

    pages_with_coverage = join_decisions(
        pages, {"page": page_key}, _compute_block_coverage(blocks, min_run)
    ).select("row.*", "covers")
    return pages_with_coverage.mapInArrow(
        extract_partition,
        "page_id BIGINT, url STRING, text STRING, repeated_blocks BIGINT",
    )


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix positions sorted by their first `depth` tokens, and the offsets of groups sharing that prefix.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, by a pair of prefix ranks from the
    previous pass.
    """
    ranks = tokens.astype(np.int64) + 1
    prefix_length = 1
    suffix_array = np.arange(len(tokens))
    tied_indices = np.arange(len(tokens))
    while True:
        step = min(prefix_length, depth - prefix_length)
        rank_pairs = ranks << 32
        rank_pairs[: max(len(ranks) - step, 0)] |= ranks[step:]
        suffixes = suffix_array[tied_indices]
        suffix_array[tied_indices] = suffixes[np.argsort(rank_pairs[suffixes])]
        offsets = find_run_offsets(rank_pairs[suffix_array])
        prefix_length = prefix_length + step
        if prefix_length >= depth:
            return suffix_array, offsets
        sizes = np.diff(offsets)
        ranks[suffix_array], tied_indices = lengths_to_run_ids(sizes) + 1, span_indices(
            offsets[:-1][sizes > 1], sizes[sizes > 1]
        )


def count_pages_per_ngram(
    tokens: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> np.ndarray:
    """For each token position, count the distinct pages containing the n-gram that starts there."""
    suffix_array, offsets = build_suffix_array(tokens, ngram_size)
    sizes = np.diff(offsets)
    repeated_positions = suffix_array[
        span_indices(offsets[:-1][sizes > 1], sizes[sizes > 1])
    ]
    group_ids = lengths_to_run_ids(sizes[sizes > 1])
    group_page_pairs = np.sort(group_ids << 32 | page_ids[repeated_positions])
    counts = np.ones(len(tokens), np.int64)
    counts[repeated_positions] = np.bincount(
        group_page_pairs[find_run_offsets(group_page_pairs)[:-1]] >> 32
    )[group_ids]
    return counts


def _extract_content_blocks(
    records: DataFrame, min_run: int, part_bytes: int
) -> DataFrame:
    """Extract content blocks as `_BLOCKS_SCHEMA` rows, skipping hosts known to have only one distinct page."""
    ranges = plan_ranges(records, part_bytes)
    spread_keys = ranges.spread_keys()

    def extract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, boundary_keys in with_boundary_keys(
            rebatch_by_weight(
                batches, "size", MAX_SIZE_FACTOR * part_bytes, together="key"
            )
        ):
            for start, end in pairwise(find_run_offsets(batch["key"].to_numpy())):
                host_key, pages = batch["key"][start].as_py(), list(
                    _parse_pages(batch[start:end])
                )
                is_complete_host = (
                    host_key not in boundary_keys and host_key not in spread_keys
                )
                if len({page.identity for page in pages}) >= (
                    2 if is_complete_host else 1
                ):
                    yield _build_block_batch(host_key, pages, is_complete_host, min_run)

    return ranges.deal(records).mapInArrow(extract_blocks, _BLOCKS_SCHEMA)


def _parse_pages(records: pa.RecordBatch) -> Iterator[_Page]:
    for key, html in zip(records["tie"].to_pylist(), records["html"]):
        blocks = extract_text_blocks(html.as_py())
        if content := "\n".join(block.text for block in _select_article_blocks(blocks)):
            yield _Page(key, xxhash.xxh3_64_intdigest(content.encode()) >> 1, blocks)


def _build_block_batch(
    host_key: int, pages: Sequence[_Page], is_complete_host: bool, min_run: int
) -> pa.RecordBatch:
    """Build `_BLOCKS_SCHEMA` rows for a chunk of a host, with the candidate n-grams that overlap each block's words."""
    texts, _, *block_fields = zip(*(block for page in pages for block in page.blocks))
    slots, _, in_article, is_non_content = map(np.array, block_fields)
    is_open = ~(
        in_article
        & np.concatenate([_flag_body_text(page.blocks, {}) for page in pages])
    )
    page_keys, content_hashes, blocks_per_page = np.array(
        [(page.key, page.identity, len(page.blocks)) for page in pages]
    ).T
    words, (unique_slots, slot_codes) = split_words(
        pa.array(texts, pa.large_string())
    ), np.unique(slots, return_inverse=True)

    block_lengths = words.counts + 2 * _TAG_TOKENS
    block_pages = lengths_to_run_ids(blocks_per_page)
    tokens = np.repeat(len(words.vocabulary) + slot_codes, block_lengths)
    token_pages = np.repeat(block_pages, block_lengths)
    word_starts = lengths_to_offsets(block_lengths)[:-1] + _TAG_TOKENS
    tokens[span_indices(word_starts, words.counts)] = words.codes
    page_counts = count_pages_per_ngram(
        tokens, np.unique(content_hashes, return_inverse=True)[1][token_pages], min_run
    )
    page_counts[
        np.append(token_pages, np.full(min_run - 1, -1))[min_run - 1 :] != token_pages
    ] = 0

    batches = []
    token_hashes = np.concatenate([words.vocabulary_hashes(), splitmix64(unique_slots)])
    for block_mask, min_pages in zip(
        (is_open, ~is_open), _min_page_counts(content_hashes, is_complete_host)
    ):
        block_indices = np.flatnonzero(block_mask & ~is_non_content)
        candidates = np.flatnonzero(page_counts >= min_pages)
        first_candidates = np.searchsorted(
            candidates, word_starts[block_indices] - min_run + 1
        )
        candidate_counts = (
            np.searchsorted(
                candidates, word_starts[block_indices] + words.counts[block_indices]
            )
            - first_candidates
        )
        ngram_starts = candidates[span_indices(first_candidates, candidate_counts)]
        ngram_hashes = splitmix64(np.full(len(ngram_starts), host_key))
        for offset in range(min_run):
            ngram_hashes = splitmix64(
                ngram_hashes + token_hashes[tokens[ngram_starts + offset]]
            )
        fields = {
            "run": ngram_hashes.view(np.int64),
            "start": ngram_starts
            - np.repeat(word_starts[block_indices], candidate_counts),
        }
        entries = pa.record_batch(fields).to_struct_array()
        columns = {
            "host": np.full(len(block_indices), host_key),
            "page": page_keys[block_pages[block_indices]],
            "identity": content_hashes[block_pages[block_indices]],
            "number": span_indices(0, blocks_per_page)[block_indices],
            "slot": slots[block_indices],
            "n_words": words.counts[block_indices],
            "is_open": is_open[block_indices],
            "runs": pa.ListArray.from_arrays(
                lengths_to_offsets(candidate_counts).astype(np.int32), entries
            ),
        }
        batches.append(pa.record_batch(columns))
    return pa.concat_batches(batches)


def _min_page_counts(
    content_hashes: np.ndarray, is_complete_host: bool
) -> tuple[float, float]:
    """Return a chunk's minimum distinct-page counts for candidate n-grams in `is_open` blocks and in body text.

    Pages are distributed by hash, so a chunk is a random sample of its host, and Hoeffding's inequality bounds how
    underrepresented a ubiquitous n-gram can be. Pages duplicated within the chunk are oversampled, so they do not
    count toward the bound.
    """
    copy_counts = np.unique(content_hashes, return_counts=True)[1]
    if is_complete_host:
        return 2, max(BOILERPLATE_MIN_SHARE * len(copy_counts), BOILERPLATE_MIN_PAGES)
    sample_size = np.count_nonzero(copy_counts == 1)
    return 1, max(
        BOILERPLATE_MIN_SHARE * sample_size
        - math.sqrt(-math.log(_FALSE_NEGATIVE_RATE) * sample_size / 2),
        1,
    )


def _compute_block_coverage(blocks: DataFrame, min_run: int) -> DataFrame:
    """For each `page`, compute coverage statistics for blocks that share an n-gram with another page of the host.

    Each element of `covers` has the block's `number` and `covered`, the count of its words covered by n-grams found
    in `is_open` blocks of multiple distinct pages. `is_repeated` is true if at least half the words are covered, both
    in the block and in its slot across the host. `is_ubiquitous` is true if ubiquitous n-grams cover every word.
    """
    block_cols = ["host", "page", "number", "slot", "n_words"]
    ngrams = blocks.select(*block_cols, "identity", "is_open", inline("runs"))
    page_ngrams = ngrams.groupBy("host", "run", "identity").agg(
        expr("bool_or(is_open) AS is_open")
    )
    ngram_stats = page_ngrams.groupBy("host", "run").agg(
        expr("count(*) AS pages"), expr("count_if(is_open) > 1 AS repeated")
    )
    min_pages = greatest(
        count_distinct("identity") * BOILERPLATE_MIN_SHARE, lit(BOILERPLATE_MIN_PAGES)
    )
    host_thresholds = materialize(
        blocks.groupBy("host").agg(min_pages.alias("needed")), "hosts"
    )
    repeated_ngrams = salted_join(
        ngram_stats.filter("pages > 1"), host_thresholds, ["host"], keys_from=blocks
    )
    repeated_ngrams = materialize(
        repeated_ngrams.selectExpr("run", "repeated", "pages >= needed AS ubiquitous"),
        "repeats",
    )

    covered_words = _count_covered_words(
        col("repeated") & col("is_open"), min_run
    ).alias("covered")
    is_ubiquitous = (
        _count_covered_words(col("ubiquitous"), min_run) == col("n_words")
    ).alias("is_ubiquitous")
    block_coverage = materialize(
        salted_join(ngrams, repeated_ngrams, ["run"])
        .groupBy(block_cols)
        .agg(covered_words, is_ubiquitous),
        "covers",
    )
    negated_word_counts = (
        blocks.select(block_cols)
        .distinct()
        .selectExpr("host", "slot", "-n_words AS surplus")
    )
    slots = negated_word_counts.union(
        block_coverage.selectExpr("host", "slot", "2 * covered")
    ).groupBy("host", "slot")
    slots = materialize(slots.agg(expr("sum(surplus) >= 0 AS slot_repeats")), "slots")
    is_repeated = expr("slot_repeats AND 2 * covered >= n_words AS is_repeated")
    coverage_list = collect_list(
        struct("number", "covered", is_repeated, "is_ubiquitous")
    ).alias("covers")
    return (
        salted_join(block_coverage, slots, ["host", "slot"])
        .groupBy("page")
        .agg(coverage_list)
    )


def _count_covered_words(condition: Column, min_run: int) -> Column:
    """Return an aggregate expression that counts a block's words covered by any n-gram matching `condition`."""
    starts = sort_array(collect_set(when(condition, col("start"))))

    def clipped_length(start: Column, next_start: Column) -> Column:
        return greatest(
            least(start + min_run, next_start, "n_words") - greatest(start, lit(0)),
            lit(0),
        )

    lengths = zip_with(starts, F.slice(starts, 2, size(starts)), clipped_length)
    return aggregate(lengths, lit(0).cast("bigint"), lambda acc, x: acc + x)


def _remove_boilerplate(
    page: list[TextBlock], covers: Sequence[Mapping]
) -> tuple[str, int]:
    """Return a page's main text and the number of blocks removed because they repeat across the host."""
    is_body_text = (
        _flag_body_text(
            page, {coverage["number"]: coverage["covered"] for coverage in covers}
        )
        if covers
        else []
    )
    repeated_indices = {
        coverage["number"]
        for coverage in covers
        if coverage["is_ubiquitous"]
        or (coverage["is_repeated"] and not is_body_text[coverage["number"]])
    }
    flagged_blocks = [
        block._replace(is_furniture=True) if i in repeated_indices else block
        for i, block in enumerate(page)
    ]
    return "\n".join(
        block.text for block in _select_article_blocks(flagged_blocks)
    ), len(repeated_indices)


def _flag_body_text(
    page: list[TextBlock], covered_words: Mapping[int, int]
) -> list[bool]:
    """Flag blocks that are article headings or belong to the slot with the most page-specific words."""
    words_per_slot: Counter[int] = Counter()
    for i, block in enumerate(page):
        if not block.is_furniture:
            words_per_slot[block.slot] += (
                block.text.count(" ")
                + 1
                - (0 if block.in_article else covered_words.get(i, 0))
            )
    max_words = max([1, *words_per_slot.values()])
    return [
        words_per_slot[block.slot] == max_words
        or (block.in_article and block.tag in HEADING_TAGS)
        for block in page
    ]


def _select_article_blocks(page: list[TextBlock]) -> list[TextBlock]:
    """Select a page's content blocks, dropping unique but unmarked side content such as reader comments.

    The article is the smallest element containing both the headline and the longest block. Blocks outside it are
    kept only if they share a slot with it. If no headline precedes the longest block, all content blocks are kept.
    """
    content_indices = [i for i, block in enumerate(page) if not block.is_furniture]
    longest_index = max(content_indices, key=lambda i: len(page[i].text), default=0)
    headline_index = next(
        (i for i in content_indices if i < longest_index and page[i].tag == "h1"), None
    )
    if headline_index is None:
        return [page[i] for i in content_indices]
    article_depth = min(
        block.shared_depth for block in page[headline_index + 1 : longest_index + 1]
    )
    element_ids = list(accumulate(block.shared_depth < article_depth for block in page))
    article_slots = {
        page[i].slot
        for i in content_indices
        if element_ids[i] == element_ids[headline_index]
    }
    return [page[i] for i in content_indices if page[i].slot in article_slots]
