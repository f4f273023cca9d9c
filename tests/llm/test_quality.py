"""Tests for quality filtering. The low-quality texts are synthetic and imitate spam and navigation menus."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import expr

from pacesetter.llm import quality
from pacesetter.llm.queries import read_trusted_labels
from pacesetter.llm.tables import read_corpus
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
    words_of,
)
from tests.samples import make_df


def compute_reference_metrics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_base_metrics_match_reference_implementation():
    phrase = generate_text(0, 5)
    texts = [
        *EDGE_CASE_TEXTS,
        "x " * 6,
        "ab c d e f a bc d e f",
        f"{phrase} {generate_text(1, 40)} {phrase}",
        f"{phrase} {generate_text(1, 39)} {phrase}",
        f"{phrase}\n{phrase.upper()}\n \n \n{phrase}\n{phrase}\r\n#*$%&|<>!",
        generate_text(2, 50_000) + " " + generate_text(2, 50_000),
    ]
    rows = [*enumerate(texts), (None, texts[-2]), (0, None)]
    scored_df = quality.score_documents(with_clashing_columns(documents(rows)), [0.0])
    expected = [
        (
            doc_id,
            *compute_reference_metrics(text),
            not compute_reference_metrics(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert_same_rows(scored_df.drop("score"), expected)
    assert_native_plan(scored_df)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams():
    docs = documents([(1, "good good"), (2, "bad!")])
    log_ratios = quality.fit_log_ratios(
        docs, make_df("doc_id BIGINT", [(1,), (1,), (None,), (9,)]), smoothing=1.0
    )
    # Half of all n-grams come from trusted text. "good" occurs twice; every other unigram and bigram occurs once.
    ratio_twice = math.log(3 / 2)
    ratio_once = math.log(2 / 1.5)
    ratio_unseen = math.log(1 / 1.5)
    scores = dict(
        collect_rows(
            quality.score_documents(docs, log_ratios).select("doc_id", "score")
        )
    )
    assert scores == pytest.approx(
        {1: (ratio_twice + ratio_once) / 2, 2: ratio_unseen}, abs=1e-4
    )


def test_spam_passing_base_rules_is_rejected_by_score():
    clean = [generate_text(seed, 200) for seed in range(60)]
    spam = [
        generate_text(100 + seed, 200).replace(" ", sep)
        for seed, sep in enumerate([" | ", "!! ", "$$$ "] * 2)
    ]
    docs = with_clashing_columns(
        documents(
            [*enumerate(clean + spam), (None, clean[0]), (0, clean[0]), (99, None)]
        )
    )
    log_ratios = quality.fit_log_ratios(
        docs, docs.filter("doc_id < 30"), max_trusted=25
    )
    filtered_df = quality.filter_documents(docs, log_ratios)
    assert_same_rows(filtered_df, docs.filter("doc_id < 60 OR doc_id IS NULL"))
    assert_same_rows(
        quality.score_documents(docs, log_ratios).filter("kept").select("doc_id"),
        filtered_df.select("doc_id"),
    )
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_predictions_match_held_out_labels(spark, medium_dir):
    docs, labels = (
        read_corpus(spark, medium_dir, name) for name in ("documents", "labels")
    )
    log_ratios = quality.fit_log_ratios(
        docs, read_trusted_labels(spark, medium_dir).filter("doc_id % 2 = 0")
    )
    held_out = (
        quality.score_documents(docs, log_ratios)
        .join(labels, "doc_id")
        .filter("doc_id % 2 = 1 AND NOT base_failed")
    )
    pass_rates = dict(
        collect_rows(held_out.groupBy("quality").agg(expr("avg(int(kept))")))
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


def test_falls_back_to_base_rules_without_trusted_text():
    docs = documents([(1, generate_text(0, 30))])
    assert not any(quality.fit_log_ratios(docs, documents([]), buckets=16))
    assert (
        collect_rows(
            quality.score_documents(
                documents([]), quality.fit_log_ratios(documents([]), docs, 16)
            )
        )
        == []
    )
