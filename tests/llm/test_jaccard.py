import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from pacesetter.llm import incidence, jaccard
from pacesetter.llm.incidence import ENTRY_DTYPE, build_incidence_rows
from pacesetter.llm.queries import near_duplicate_groups
from pacesetter.llm.tables import read_corpus
from tests.comparing import assert_same_rows, collect_rows
from tests.interruptions import fail_first_task_attempts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    perturb_text,
    get_physical_plan,
    generate_text,
    connected_components,
    with_clashing_columns,
    words_of,
)


def brute_force_groups(
    rows, n: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingle_sets[doc_id] = {
            tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= threshold * (len(left) + len(right) - overlap)

    roots = connected_components(
        shingle_sets,
        [
            pair
            for pair in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ],
    )
    return [
        (doc_id, len(shingles), roots[doc_id])
        for doc_id, shingles in shingle_sets.items()
    ]


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus of duplicates, near duplicates on both sides of the threshold, a chain and a shared passage."""
    passage = generate_text(1, 60)
    chain_words = generate_text(2, 400).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "ONE",
        "a a a a a",
        "a a a a a a a",
        generate_text(3, 20_000),
    ]
    texts += [generate_text(4, 50)] * 30 + [
        perturb_text(generate_text(5, 120), seed, seed % 7) for seed in range(90)
    ]
    texts += [f"{generate_text(100 + i, i % 30)} {passage}" for i in range(80)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [
        perturb_text(generate_text(200 + seed // 2, 70), seed, seed % 3)
        for seed in range(80)
    ]
    return list(zip(random.Random(0).sample(range(-500, 500), len(texts)), texts))


def run_jaccard_groups(rows, **options):
    return jaccard.find_jaccard_groups(
        with_clashing_columns(documents(rows)), **options
    ).drop("n_rows")


def test_row_block_cells_are_independent_of_slice_size(corpus, monkeypatch):
    texts = [text or "" for _, text in corpus]
    block = pa.record_batch({"text": texts, "bytes": [len(text) + 1 for text in texts]})
    shingles, row_indices = incidence._distinct_cells(block, 5)
    assert np.bincount(row_indices).tolist() == [
        size for _, size, _ in brute_force_groups(corpus)
    ]
    monkeypatch.setattr(incidence, "_SLICE_BYTES", 1)
    assert all(
        map(
            np.array_equal, incidence._distinct_cells(block, 5), (shingles, row_indices)
        )
    )


def test_groups_match_brute_force(corpus):
    assert_same_rows(run_jaccard_groups(corpus), brute_force_groups(corpus))


@pytest.mark.usefixtures("as_if_large")
def test_groups_match_brute_force_with_small_blocks_and_custom_parameters(corpus):
    actual_df = run_jaccard_groups(
        corpus, n=3, threshold=0.85, block_bytes=4_000, tile_rows=5
    )
    assert_same_rows(actual_df, brute_force_groups(corpus, 3, Fraction(17, 20)))


def test_second_pass_alone_finds_all_edges(corpus, monkeypatch):
    original_diagonal_links = jaccard._diagonal_links
    monkeypatch.setattr(
        jaccard,
        "_diagonal_links",
        lambda *args: original_diagonal_links(*args).limit(0),
    )
    assert_same_rows(
        run_jaccard_groups(corpus, tile_rows=7), brute_force_groups(corpus)
    )


def test_near_duplicates_with_recurring_edits_share_keys():
    rows = [
        (doc_id, f"{generate_text(6, 100)} {generate_text(1_000 + doc_id // 2, 25)}")
        for doc_id in range(400)
    ]
    incidence_df = build_incidence_rows(documents(rows), 5, Fraction(3, 4), 1 << 20)
    assert incidence_df.select("keys").distinct().count() == 1


def test_block_is_shuffled_once_for_multiple_tiles(monkeypatch):
    rows = [
        (seed, perturb_text(generate_text(6, 100), seed, seed % 7))
        for seed in range(300)
    ]
    join_inputs = []
    original_join = jaccard.salted_join
    monkeypatch.setattr(
        jaccard,
        "salted_join",
        lambda left_df, *args: join_inputs.append(left_df)
        or original_join(left_df, *args),
    )
    assert_same_rows(run_jaccard_groups(rows, tile_rows=4), brute_force_groups(rows))
    num_blocks, num_tiles = (
        join_inputs[0].selectExpr("count(*)", "sum(size(partners))").first()
    )
    assert num_blocks < num_tiles


def test_overlaps_are_exact_beyond_float32_precision():
    block = jaccard.Block(
        np.rec.fromarrays([[2]], names="length"),
        np.array([(1, 1 << 24), (2, 1)], ENTRY_DTYPE),
    )
    assert jaccard.compute_overlaps(block, block).tolist() == [[(1 << 24) + 1]]


def test_task_retries_do_not_change_groups(corpus):
    docs_df = fail_first_task_attempts(documents(corpus).repartition(3))
    assert_same_rows(
        jaccard.find_jaccard_groups(docs_df, block_bytes=20_000).drop("n_rows"),
        brute_force_groups(corpus),
    )


def test_column_blocks_are_assigned_round_robin_and_shuffled_once():
    plan = get_physical_plan(
        build_incidence_rows(
            documents([(1, generate_text(0, 50))]), 5, Fraction(3, 4), 100
        )
    )
    assert re.findall(r"Exchange (\w+)", plan) == [
        "hashpartitioning",
        "shufflepartitionidpassthrough",
    ]


def test_similarity_threshold_is_inclusive():
    words = generate_text(0, 10).split()
    rows = [
        (1, " ".join(words[:7])),
        (2, " ".join(words[:8])),
        (3, " ".join(words[:10])),
    ]
    assert_same_rows(run_jaccard_groups(rows), [(1, 3, 1), (2, 4, 1), (3, 6, 3)])


def test_sample_document_groups_match_brute_force(spark, small_dir):
    rows = collect_rows(
        read_corpus(spark, small_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(near_duplicate_groups(spark, small_dir), brute_force_groups(rows))


def test_overlaps_match_dense_product_for_rare_and_frequent_columns():
    rng = np.random.default_rng(0)
    weights = rng.integers(1, 9, 5_000)
    densities = rng.choice([0.01, 0.6], 5_000)
    left, right = (rng.random((num_rows, 5_000)) < densities for num_rows in (70, 90))

    def to_block(matrix: np.ndarray) -> jaccard.Block:
        columns = np.nonzero(matrix)[1]
        lengths = np.rec.fromarrays([matrix.sum(axis=1)], names="length")
        return jaccard.Block(
            lengths, np.rec.fromarrays([columns, weights[columns]], ENTRY_DTYPE)
        )

    assert (
        jaccard.compute_overlaps(to_block(left), to_block(right))
        == (left * weights) @ right.T
    ).all()


def test_deduplication_keeps_one_row_per_group_and_duplicate_id():
    text = generate_text(0, 100)
    other_text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, perturb_text(text, 0, 1)),
        (3, perturb_text(text, 0, 1)),
        (8, other_text),
        (8, ""),
        (None, text),
        (9, None),
    ]
    docs_df = with_clashing_columns(documents(rows))
    groups_df = jaccard.find_jaccard_groups(docs_df)
    assert_same_rows(
        groups_df.drop("n_shingles"), [(3, 3, 2), (5, 3, 1), (8, 8, 2), (9, 9, 1)]
    )
    expected = [rows[1], (8, ""), (None, text), (9, None)]
    assert_same_rows(
        jaccard.deduplicate_by_group(docs_df, groups_df),
        with_clashing_columns(documents(expected)),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_empty_or_blank_input(rows):
    assert_same_rows(
        run_jaccard_groups(rows), [(doc_id, 0, doc_id) for doc_id, _ in rows]
    )
