import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacesetter.llm.lines import drop_recurring_lines, assign_templates
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import VOCABULARY, documents, generate_text, with_clashing_columns


def run_drop_recurring_lines(rows, **options):
    return drop_recurring_lines(documents(rows), **options).drop("dropped_lines")


def byline(seed: int) -> str:
    return f"Posted by {VOCABULARY[seed]} on {seed} May at {seed % 24}:15 in the {VOCABULARY[-seed]} forum"


@settings(deadline=None, database=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.integers(0, 1), st.lists(st.integers(0, 2), min_size=5, max_size=5)
        ),
        min_size=1,
    )
)
def test_indexed_template_assignment_matches_brute_force(lines):
    lines.sort(key=lambda line: line[0])
    templates, expected = {}, []
    for line_index, (leaf, words) in enumerate(lines):
        candidates = {
            template_id: [
                word if word == template_word else None
                for word, template_word in zip(words, template)
            ]
            for template_id, template in templates.items()
            if lines[template_id][0] == leaf
        }
        best_id = min(
            candidates,
            key=lambda template_id: candidates[template_id].count(None),
            default=None,
        )
        if best_id is None or 5 - candidates[best_id].count(None) < math.ceil(5 * 0.6):
            best_id, candidates[line_index] = line_index, words
        templates[best_id] = candidates[best_id]
        expected.append(best_id)
    leaves = np.array([leaf for leaf, _ in lines])
    tokens = np.array([words for _, words in lines]) + 3 * np.arange(5)
    assert (
        assign_templates(
            leaves, tokens.ravel().astype(np.uint32), np.full(len(lines), 5), 0.6
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("keep_first", [True, False])
def test_drops_templated_lines_and_keeps_prose(keep_first):
    rows = [
        (
            n,
            f"{generate_text(n, 30)}\n{byline(n)}\n\nAll  rights reserved.\n{generate_text(99 + n, 9)}",
        )
        for n in range(1, 40)
    ]
    expected = [
        (n, f"{generate_text(n, 30)}\n\n{generate_text(99 + n, 9)}")
        for n in range(1, 40)
    ]
    assert_same_rows(
        run_drop_recurring_lines(rows, keep_first=keep_first),
        rows[:1] + expected[1:] if keep_first else expected,
    )


def test_keeps_templates_below_document_frequency_threshold():
    rows = [
        (1, "said twice\nsaid twice\nsaid twice\nHome page of the site\n1 2 3 total"),
        (2, "said twice\nOur page of the site\n4 5 6 total"),
        (3, "My page of the site\n7 8 9 total"),
    ]
    assert_same_rows(run_drop_recurring_lines(rows), rows)


def test_deduplicates_long_lines_shared_by_two_documents():
    passage = generate_text(0, 60)
    sentence = generate_text(1, 10)
    short_line = generate_text(2, 9)
    unique_line = generate_text(3, 60)
    first_row = (1, f"{passage} today\n{sentence}\n{short_line}")
    rows = [
        first_row,
        (2, f"{unique_line}\n{passage} again\n{sentence}\n{short_line}\n{unique_line}"),
    ]
    assert_same_rows(
        run_drop_recurring_lines(rows),
        [first_row, (2, f"{unique_line}\n{short_line}\n{unique_line}")],
    )


@pytest.mark.usefixtures("as_if_large")
def test_detects_rare_template_when_oversized_leaf_is_split():
    unrelated_lines = [f"Posted by {generate_text(seed, 10)}" for seed in range(60)]
    rare_lines = [
        f"Posted by {name} who is one of our three senior editors here"
        for name in ("Ann", "Bo", "Cy")
    ]
    lines = [
        byline(1),
        rare_lines[0],
        *unrelated_lines,
        *rare_lines[1:],
        *map(byline, range(2, 150)),
    ]
    expected = [
        (doc_id, line if doc_id < 62 else "") for doc_id, line in enumerate(lines)
    ]
    assert_same_rows(
        run_drop_recurring_lines(enumerate(lines), leaf_tokens=150), expected
    )


def test_preserves_edge_case_rows_and_extra_columns():
    long_text = "\n".join(generate_text(seed, 12) for seed in range(5_000))
    unchanged_rows = [(3, None), (4, ""), (5, long_text)]
    rows = [
        (1, "menu"),
        (1, "menu"),
        (2, "menu\nb"),
        (2, "c\nmenu"),
        (None, " \nmenu\n"),
        *unchanged_rows,
    ]
    expected = [
        (1, "menu"),
        (1, "menu"),
        (2, "b"),
        (2, "c"),
        (None, " \n"),
        *unchanged_rows,
    ]
    actual = drop_recurring_lines(with_clashing_columns(documents(rows))).collect()
    assert_same_rows(
        [row[:-1] for row in actual], with_clashing_columns(documents(expected))
    )
    assert sorted(row.dropped_lines for row in actual if row.dropped_lines) == [
        [0],
        [1],
        [1],
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "\n")]])
def test_handles_empty_or_blank_input(rows):
    assert sorted(collect_rows(run_drop_recurring_lines(rows))) == rows
