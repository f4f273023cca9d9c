import re
from itertools import combinations

import pytest
from pyspark.sql.functions import col, lit, sequence, size

from pacesetter.llm import spotsigs
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    COMMON_WORDS,
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    perturb_text,
    generate_text,
    connected_components,
    with_clashing_columns,
)
from tests.samples import make_df


def chains(text: str | None, chain: int = 4, distance: int = 1) -> set:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    anchors = (
        spotsigs.ANCHORS
        if 50 * sum(word in spotsigs.ANCHORS for word in words) >= len(words)
        else ()
    )
    signatures = set()
    for i, word in enumerate(words):
        if word in anchors or not anchors:
            content_words = [
                next_word
                for next_word in words[i + 1 : i + 200]
                if next_word not in anchors
            ]
            signatures.add((word, *content_words[distance - 1 :: distance][:chain]))
    return signatures or {text or ""}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("chain, distance", [(4, 1), (2, 3)])
def test_jaccard_similarity_matches_reference_implementation(chain, distance):
    texts = [*EDGE_CASE_TEXTS, "The of the", "bada bada kilo", "bada bada kilo mesa"]
    texts += [generate_text(0, 100), perturb_text(generate_text(0, 100), 0, 5)]
    pairs = [
        *combinations(texts, 2),
        (generate_text(1, 20_000), perturb_text(generate_text(1, 20_000), 0, 300)),
    ]
    left, right = (
        spotsigs.signatures(col(name), chain=chain, distance=distance)
        for name in ("one", "other")
    )
    actual = make_df("one STRING, other STRING", pairs).select(
        size(left), spotsigs.jaccard_similarity(left, right)
    )
    signature_pairs = [
        [chains(text, chain, distance) for text in pair] for pair in pairs
    ]
    assert_same_rows(
        actual, [(len(pair[0]), jaccard(*pair)) for pair in signature_pairs]
    )


def test_fingerprint_ignores_leading_navigation_menu():
    text = f"The {generate_text(0, 200)}"
    docs = documents(
        [
            (1, text),
            (1, text),
            (None, f"Home | News | Sport\n{text.upper()}"),
            (2, None),
            (3, ""),
        ]
    )
    fingerprints = spotsigs.fingerprint_documents(with_clashing_columns(docs))
    counts = fingerprints.groupBy(spotsigs.signatures_to_hex(col("signatures"))).count()
    assert sorted(count for _, count in collect_rows(counts)) == [2, 3]
    assert_native_plan(fingerprints)


def test_pairs_with_size_ratio_below_threshold_are_pruned(spark):
    small = sequence(lit(1), lit(3))
    large = sequence(lit(1), lit(4))
    actual = spark.range(1).select(
        *(
            spotsigs.jaccard_similarity(small, large, threshold)
            for threshold in (0.75, 0.76)
        )
    )
    assert tuple(actual.first()) == (0.75, 0.0)


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_brute_force_comparison():
    words = generate_text(9, 400).split()
    texts = [
        None,
        "",
        *[generate_text(0, 80)] * 10,
        *(
            perturb_text(generate_text(seed % 4, 150), seed, seed % 9)
            for seed in range(90)
        ),
    ]
    texts += [" ".join(words[:length]) for length in range(400, 100, -35)]
    signatures = list(map(chains, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(signatures)), 2)
        if jaccard(signatures[a], signatures[b]) >= 0.75
    ]
    fingerprints = spotsigs.fingerprint_documents(
        documents([*enumerate(texts), (2, texts[2]), (None, texts[2])])
    )
    assert_same_rows(
        spotsigs.find_matching_groups(fingerprints),
        connected_components(range(len(signatures)), edges).items(),
    )


def test_only_candidate_signatures_are_materialized_twice(monkeypatch):
    texts = [
        *(generate_text(seed, 200) for seed in range(20)),
        perturb_text(generate_text(0, 200), 0, 1),
        generate_text(1, 200),
    ]
    materialized = []
    original_settle = spotsigs.settle
    monkeypatch.setattr(
        spotsigs,
        "settle",
        lambda *args: materialized.append(original_settle(*args)) or materialized[-1],
    )
    groups = spotsigs.find_matching_groups(
        spotsigs.fingerprint_documents(documents(enumerate(texts)))
    )
    assert_same_rows(groups.filter("group_id <> doc_id"), [(20, 0), (21, 1)])
    assert (
        len(texts)
        <= sum(df.count() for df in materialized if "signatures" in df.columns)
        <= len(texts) + 2
    )


def test_anchors_can_be_learned_from_the_corpus():
    assert spotsigs.find_common_words(
        documents((seed, generate_text(seed, 300)) for seed in range(20)), 5
    ) == sorted(COMMON_WORDS)


def test_empty_input_returns_no_groups():
    assert (
        collect_rows(
            spotsigs.find_matching_groups(spotsigs.fingerprint_documents(documents([])))
        )
        == []
    )
