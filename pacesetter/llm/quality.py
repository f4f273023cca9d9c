"""Quality filtering with heuristics and a likelihood ratio. Documents are processed using only DataFrame functions.

Unigrams and bigrams are hashed into a fixed number of buckets, and two multinomials are fitted over the buckets:
one on trusted documents and one on the whole corpus. A document's score is the mean log-likelihood ratio of its
n-grams under the trusted model versus the corpus model. The features follow Xie et al., "Data Selection for
Language Models via Importance Resampling" (2023), but a fixed threshold replaces the resampling.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    regexp_count,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from pacesetter.llm.columns import (
    WORD_PATTERN,
    constant_array,
    let,
    matches,
    null_to_empty,
)

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
SYMBOL_PATTERN = "[#*$%&|<>]"

# Text similar to the trusted documents scores at or slightly above 0. The margin allows for noise in short documents.
SCORE_THRESHOLD = -0.25

# Tokenize punctuation runs separately so they are recognized regardless of the adjacent word.
_TOKEN_PATTERN = f"[^{re.escape(string.punctuation + string.whitespace)}]++|[{re.escape(string.punctuation)}]++"


def fit_log_ratios(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 1 << 15,
    max_trusted: int = 50_000,
    smoothing: float = 2.0,
) -> list[float]:
    """Return the log ratio of each bucket's probability in the trusted documents to its probability in all `docs`.

    Both distributions are counted in a single scan. Trusted ids are deduplicated, and those that are null or missing
    from `docs` are ignored. Without any trusted text all log ratios are 0, so only the heuristics apply.

    Args:
        trusted: the `doc_id` of known high-quality documents.
        max_trusted: maximum number of trusted documents to fit on, chosen by smallest id hash. This bounds the
            broadcast size; the full corpus is always counted.
        smoothing: pseudocount added to each bucket's trusted count, and proportionally to its corpus count. Shrinks
            the log ratios of rare buckets towards 0.
    """
    trusted_ids = (
        trusted.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    labeled_docs = docs.select("doc_id", "text").join(
        broadcast(trusted_ids.withColumn("trusted", lit(1))), "doc_id", "left"
    )
    ngram_buckets = _feature_buckets(
        col("token"), get("tokens", col("at") + 1), buckets
    )
    bucket_counts = (
        labeled_docs.select(
            "trusted", explode(array(_token_hashes(col("text")))).alias("tokens")
        )
        .select("*", posexplode("tokens").alias("at", "token"))
        .select("trusted", explode(array(*ngram_buckets)).alias("bucket"))
        .groupBy("bucket")
        .agg(count("trusted"), count("*"))
        .collect()
    )
    trusted_fraction = sum(
        trusted_count for _, trusted_count, _ in bucket_counts
    ) / max(sum(corpus_count for *_, corpus_count in bucket_counts), 1)
    log_ratios = [0.0] * buckets
    for bucket, trusted_count, corpus_count in bucket_counts:
        log_ratios[bucket] = round(
            math.log(
                (trusted_count + smoothing)
                / (corpus_count * trusted_fraction + smoothing)
            ),
            4,
        )
    return log_ratios


def score_documents(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return each document's `doc_id`, quality metrics, `score` and filter result.

    - `n_words`, `word_chars`: number of words and their total length in code points.
    - `n_symbols`: number of characters matching `SYMBOL_PATTERN`.
    - `n_dup_lines`: number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: number of words covered by repeated 5-grams.
    - `base_failed`: true if there are fewer than ten words or more than 20% are in repeated 5-grams.
    - `kept`: true if the document passes the heuristics and its score is at least `threshold`.

    Each row is scored independently on its full text, including rows with null or duplicate ids. Null or empty text
    gets 0 for all metrics and fails. Empty input yields empty output, and other columns are ignored.
    """
    text = null_to_empty("text")

    def compute_metrics(words: Column) -> Column:
        return struct(
            size(words).cast("bigint").alias("n_words"),
            length(array_join(words, "")).cast("bigint").alias("word_chars"),
            regexp_count(text, lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
            _count_duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            _score(text, log_ratios).alias("score"),
        )

    metrics = docs.select(
        "doc_id", inline(transform(array(matches(text, WORD_PATTERN)), compute_metrics))
    )
    fails_heuristics = _fails_heuristics(col("n_words"), col("n_repeat_words"))
    passes_filter = ~fails_heuristics & (col("score") >= threshold)
    return metrics.select(
        *metrics.columns[:-1],
        fails_heuristics.alias("base_failed"),
        passes_filter.alias("kept"),
        "score",
    )


def filter_documents(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return the rows that `score_documents` marks as `kept`, preserving all columns and avoiding a shuffle."""
    text = null_to_empty("text")
    fails_heuristics = let(
        matches(text, WORD_PATTERN),
        lambda words: _fails_heuristics(
            size(words).cast("bigint"), _count_repeated_words(words)
        ),
    )
    return docs.filter(~fails_heuristics & (_score(text, log_ratios) >= threshold))


def _hash_strings(strings: Column) -> Column:
    return transform(strings, lambda x: xxhash64(x))


def _token_hashes(text: Column) -> Column:
    return _hash_strings(matches(null_to_empty(text), _TOKEN_PATTERN))


def _next_tokens(tokens: Column) -> Column:
    return F.slice(tokens, 2, size(tokens))


def _feature_buckets(
    token: Column, next_token: Column, buckets: int
) -> tuple[Column, Column]:
    """Return the unigram and bigram buckets for a hashed token. `next_token` is null for the last token."""
    bigram = shiftright(token, 32).bitwiseXOR(
        coalesce(next_token, lit(0).cast("bigint"))
    )
    return pmod(token, buckets).cast("int"), pmod(bigram, buckets).cast("int")


def _score(text: Column, log_ratios: Sequence[float]) -> Column:
    def mean_log_ratio(ratios: Column, tokens: Column) -> Column:
        def score_token(token: Column, next_token: Column) -> Column:
            unigram, bigram = _feature_buckets(token, next_token, len(log_ratios))
            return ratios[unigram] + ratios[bigram]

        total = aggregate(
            zip_with(tokens, _next_tokens(tokens), score_token),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        return total / greatest(size(tokens) * 2.0, lit(1.0))

    return let(
        constant_array(log_ratios, "double"),
        lambda ratios: let(_token_hashes(text), partial(mean_log_ratio, ratios)),
    )


def _fails_heuristics(n_words: Column, n_repeat_words: Column) -> Column:
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _count_duplicate_lines(text: Column) -> Column:
    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(nonblank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Duplicates are found in O(n log n) by sorting 64-bit hashes."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        span_lengths = zip_with(
            starts,
            _next_tokens(starts),
            lambda start, next_start: least(next_start - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(span_lengths, lit(0), lambda acc, x: acc + x)

    def count_from_hashes(ngram_hashes: Column) -> Column:
        ngrams = transform(
            ngram_hashes,
            lambda hash_, start: struct(hash_.alias("hash"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(ngram_hashes)) < size(ngram_hashes)
        return when(
            has_duplicates,
            let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words),
        )

    def hash_ngrams(word_hashes: Column) -> Column:
        # Avoid `slice`, which copies the whole array for every n-gram.
        starts = when(
            size(words) >= REPEAT_WINDOW, sequence(lit(0), size(words) - REPEAT_WINDOW)
        )
        return transform(
            starts,
            lambda start: xxhash64(
                *(word_hashes[start + offset] for offset in range(REPEAT_WINDOW))
            ),
        )

    return coalesce(
        let(let(_hash_strings(words), hash_ngrams), count_from_hashes), lit(0)
    ).cast("bigint")
