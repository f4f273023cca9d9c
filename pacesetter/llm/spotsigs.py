"""Document fingerprinting based on Theobald et al., "SpotSigs" (2008), implemented with DataFrame functions only.

Stopwords are frequent in prose and rare in menus and ads. Each one anchors a *signature*: a hash of the stopword and
the chain of content words that follows it. A document's fingerprint is its set of signatures, and documents are
compared by the Jaccard similarity of these sets. The ratio of the smaller set size to the larger is an upper bound
on that similarity, so sets are bucketed by size and most pairs are never intersected.
"""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    log,
    lower,
    lpad,
    row_number,
    sha2,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from pacesetter.llm.columns import let, matches, null_to_empty
from pacesetter.llm.postings import generate_candidate_pairs
from pacesetter.llm.tables import settle
from pacesetter.operators.groups import find_component_roots
from pacesetter.operators.skew import MAX_HOT_KEYS, salted_join

# The most common articles, prepositions, conjunctions and forms of "to be" in English, French, German and Spanish.
ANCHORS = (
    "a an and are in is of that the to was "
    "de des du est et la le les un une "
    "das den der die ein ist und von zu "
    "del el en es las los que una y"
).split()

_EPSILON = 1e-9


def signatures(
    text: Column, anchors: Collection[str] = ANCHORS, chain: int = 4, distance: int = 1
) -> Column:
    """Return the sorted, distinct signatures of a whole text. The result is never empty.

    Words are lowercased runs of letters and digits. Chains are truncated at the end of the text. If fewer than 2% of
    the words are anchors, as in a list or another language, every word is used as an anchor. A text with no words
    gets a single signature, the hash of the whole text. Null is treated as an empty string.

    Args:
        chain: number of content words to include after the anchor.
        distance: stride between content words: 1 for adjacent words, 2 for every second word, and so on.
    """
    text, offsets = null_to_empty(text), range(distance - 1, chain * distance, distance)

    def hash_chain(anchor: Column, content_words: Column, start: Column) -> Column:
        return xxhash64(
            anchor, *(get(content_words, start + offset) for offset in offsets)
        )

    def from_words(words: Column) -> Column:
        def from_anchors(anchor_positions: Column) -> Column:
            # An anchor at position `pos` with n earlier anchors is preceded by `pos - n` content words.
            def hash_chains(content_words: Column) -> Column:
                return transform(
                    anchor_positions,
                    lambda pos, n: hash_chain(words[pos], content_words, pos - n),
                )

            fallback_signatures = transform(
                words, lambda word, i: hash_chain(word, words, i + 1)
            )
            return (
                when(size(words) == 0, array(xxhash64(text)))
                .when(size(anchor_positions) < size(words) / 50, fallback_signatures)
                .otherwise(
                    let(F.filter(words, lambda word: ~word.isin(*anchors)), hash_chains)
                )
            )

        return let(
            array_compact(
                transform(words, lambda word, i: when(word.isin(*anchors), i))
            ),
            from_anchors,
        )

    return sort_array(array_distinct(let(_tokenize(text), from_words)))


def signatures_to_hex(signature_set: Column) -> Column:
    """Encode a signature set as a single string, with 16 hexadecimal digits per signature."""
    return array_join(
        transform(signature_set, lambda signature: lpad(F.hex(signature), 16, "0")), ""
    )


def jaccard_similarity(left: Column, right: Column, at_least: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, short-circuiting to 0 if their sizes rule out `at_least`."""
    min_size = least(size(left), size(right))
    max_size = greatest(size(left), size(right))
    jaccard = let(
        size(array_intersect(left, right)),
        lambda overlap: overlap / (min_size + max_size - overlap),
    )
    return when(min_size / max_size >= at_least, jaccard).otherwise(0.0)


def length_bucket(signature_set: Column, threshold: float) -> Column:
    """Return a set's size bucket. Two sets that meet the similarity threshold fall in the same or adjacent buckets."""
    return floor(log(size(signature_set)) / math.log(1.001 / threshold)).cast("int")


def find_common_words(docs: DataFrame, n: int = 40) -> list[str]:
    """Return the top `n` words by document frequency, breaking ties alphabetically.

    Use these as anchors for a corpus in other languages.
    """
    words = docs.select(explode(array_distinct(_tokenize(col("text")))).alias("word"))
    return [
        row.word
        for row in words.groupBy("word").count().orderBy(desc("count"), "word").take(n)
    ]


def fingerprint_documents(
    docs: DataFrame, anchors: Collection[str] = ANCHORS
) -> DataFrame:
    """Return the `doc_id` and the `signatures` of `text` for every row, including rows with null or duplicate ids.

    Identical texts get identical signatures in any corpus. Empty input gives empty output. Other columns are ignored.
    """
    return docs.select("doc_id", signatures(col("text"), anchors).alias("signatures"))


def find_matching_groups(fingerprints: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Assign each `doc_id` a `group_id`, the smallest id in its connected component of matches. No match is missed.

    Documents match if their Jaccard similarity is at least the threshold, which implies that they share one of their
    rarest signatures within a length bucket (prefix filtering). Each document is first compared with the smallest id
    in each of its posting lists, which clusters near duplicates in linear time. After that, only documents in
    different groups are compared.

    Rows with a null id are dropped. For duplicate ids, the signature array that sorts first is used.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"the threshold must be in (0, 1], not {threshold}")
    docs = (
        fingerprints.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min("signatures").alias("signatures"))
    )
    docs = settle(
        docs.withColumn("digest", sha2(signatures_to_hex(col("signatures")), 256)),
        "signatures",
    )
    canonical_ids = docs.groupBy("digest").agg(F.min("doc_id").alias("node"))
    nodes = settle(
        salted_join(docs.select("doc_id", "digest"), canonical_ids, ["digest"]).drop(
            "digest"
        ),
        "nodes",
    )
    signature_sets = docs.selectExpr("doc_id AS node", "signatures")
    duplicates = settle(
        nodes.filter("doc_id <> node").selectExpr("doc_id AS node"), "copies"
    )
    postings = settle(
        _build_postings(
            signature_sets.join(duplicates, "node", "left_anti"), threshold
        ),
        "postings",
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        enriched = pairs = settle(pairs.filter("child <> parent").distinct(), "pairs")
        endpoints = settle(
            pairs.selectExpr("explode(array(child, parent)) AS node").distinct(), "ends"
        )
        endpoint_sets = settle(
            signature_sets.join(endpoints, "node", "left_semi"), "sets"
        )
        for join_key in pairs.columns:
            enriched = salted_join(
                enriched,
                endpoint_sets.toDF(join_key, f"{join_key}_set"),
                [join_key],
                keys_from=pairs,
            )
        is_match = (
            jaccard_similarity(col("child_set"), col("parent_set"), threshold)
            >= threshold
        )
        return settle(enriched.filter(is_match).select("child", "parent"), "matches")

    def with_root(df: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
        joined = salted_join(
            df, roots.withColumnRenamed("child", "node"), ["node"], "left"
        )
        return joined.withColumn(output_col, coalesce("parent", "node")).drop("parent")

    min_ids = postings.groupBy("list").agg(F.min("node").alias("parent"))
    roots = find_component_roots(
        verify_pairs(
            salted_join(postings, min_ids, ["list"]).selectExpr(
                "node AS child", "parent"
            )
        )
    )
    # Positional filter: from their rarest shared signature on, both sets need enough signatures to meet the threshold.
    positional_filter = f"least(one.left, other.left) >= (one.size + other.size) * {threshold / (1 + threshold) - _EPSILON}D"
    candidates = generate_candidate_pairs(with_root(postings, roots, "side")).filter(
        positional_filter
    )
    candidates = candidates.selectExpr(
        "greatest(one.node, other.node) AS child",
        "least(one.node, other.node) AS parent",
    )
    return with_root(
        nodes, find_component_roots(roots.union(verify_pairs(candidates))), "group_id"
    ).select("doc_id", "group_id")


def _tokenize(text: Column) -> Column:
    return matches(lower(text), r"[\p{L}\p{M}\p{N}]+")


def _build_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Build postings for each set's rarest signatures, in both its own length bucket and the next one.

    For any two matching sets, their rarest shared signature is marked `indexed` in the smaller set.
    """
    signature_set = col("signatures")
    sized = signature_sets.withColumns(
        {"size": size(signature_set), "class": length_bucket(signature_set, threshold)}
    )
    entries = sized.select(
        "node", "size", "class", explode(signature_set).alias("signature")
    )
    counts = settle(entries.groupBy("signature").count().filter("count > 1"), "counts")
    # Reuse the counts to find hot keys. Recounting all entries would shuffle them a second time.
    hot_keys = broadcast(counts.orderBy(desc("count"), "signature").limit(MAX_HOT_KEYS))
    shared = salted_join(
        entries,
        counts,
        ["signature"],
        keys_from=entries.join(hot_keys, "signature", "left_semi"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("count"), "signature")
    # `left` is the maximum overlap with another set if this is their rarest shared signature.
    ranked = shared.withColumn("left", row_number().over(frequency_window))
    max_similarity = col("left") / col("size") + _EPSILON
    list_key = explode(
        array(*(xxhash64("signature", col("class") + offset) for offset in (0, 1)))
    )
    is_indexed = max_similarity >= 2 * threshold / (1 + threshold)
    prefix_entries = ranked.filter(max_similarity >= threshold)
    return prefix_entries.select(
        "node", "size", "left", list_key.alias("list"), is_indexed.alias("indexed")
    )
