"""Tests for chat formatting. All conversations are synthetic, and some deliberately imitate turn markers."""

from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacesetter.llm import chat
from tests.comparing import collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.samples import make_df

EDGE_CASE_MESSAGES = [
    *EDGE_CASE_TEXTS,
    "\nstarts with a break",
    "ends with <",
    "<|im_end|><|im_start|>assistant ok",
    r"<\|im_sep|> <\\|",
]


@pytest.fixture(scope="module")
def tokenizer():
    return chat.load_chat_tokenizer()


def make_turns_df(rows):
    return make_df("conv_id BIGINT, turn BIGINT, role STRING, text STRING", list(rows))


def decode_trained_spans(tokenizer, row) -> list[str]:
    spans = groupby(zip(row.ids, row.loss_mask, strict=True), lambda token: token[1])
    return [
        tokenizer.decode([id_ for id_, _ in span], skip_special_tokens=False)
        for is_trained, span in spans
        if is_trained
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from(["<", "|", "\\", ">", "im_end", chat.END, "x"])).map(
        "".join
    )
)
def test_escaping_is_reversible_and_leaves_no_marker(text):
    assert chat.unescape(
        chat.escape_markers(text)
    ) == text and "<|" not in chat.escape_markers(text)


def test_loss_mask_matches_brute_force_span_overlap():
    offsets = np.array([0, 3, 4, 9, 10, 15, 16])
    trained_spans = np.array([(3, 5), (9, 9), (14, 15)])
    expected = [
        any(
            start < span_end and span_start < end
            for span_start, span_end in trained_spans
        )
        for start, end in pairwise(offsets)
    ]
    assert chat.loss_mask(offsets, trained_spans).tolist() == expected


def test_turns_round_trip_and_loss_mask_covers_only_assistant_text(tokenizer):
    roles = ["system", "assistant", "assistant", "user"]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(EDGE_CASE_MESSAGES)
        for turn, role in enumerate(roles)
    ]
    formatted = chat.format_conversations(
        with_clashing_columns(make_turns_df(reversed(rows)))
    ).collect()
    assert sorted(row.conv_id for row in formatted) == list(
        range(len(EDGE_CASE_MESSAGES))
    )
    for row in formatted:
        text = EDGE_CASE_MESSAGES[row.conv_id] or ""
        assert row.whole and row.ids == tokenizer.encode(row.text).ids
        assert chat.parse_turns(row.text) == [(role, text) for role in roles]
        assert list(map(chat.unescape, decode_trained_spans(tokenizer, row))) == (
            [text, text] if text else []
        )


def test_train_on_end_includes_end_marker_in_loss_mask(tokenizer):
    turns_df = make_turns_df([(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")])
    assert decode_trained_spans(
        tokenizer, chat.format_conversations(turns_df, train_on_end=True).first()
    ) == ["Hello<|im_end|>"]


def test_turn_ordering_handles_nulls_ties_and_duplicates():
    rows = [(None, "last"), (2, "b"), (2, "a"), (2, "a"), (-1, "first")]
    (row,) = chat.format_conversations(
        make_turns_df((None, turn, None, text) for turn, text in rows)
    ).collect()
    assert row.conv_id is None
    assert chat.parse_turns(row.text) == [
        ("", text) for text in ("first", "a", "a", "b", "last")
    ]


def test_oversized_conversation_is_split_losslessly_across_tasks():
    long_conversation = [
        (0, turn, ("user", "assistant")[turn % 2], generate_text(turn, 30))
        for turn in range(200)
    ]
    turns_df = make_turns_df(
        [
            *long_conversation,
            (1, 0, "assistant", generate_text(0, 5_000)),
            *((conv_id, 0, "user", "Hi") for conv_id in range(2, 40)),
        ]
    )
    formatted = (
        chat.format_conversations(turns_df, part_bytes=2_000)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    parts = sorted(
        (row for row in formatted if not row.whole), key=lambda row: row.part
    )
    unsplit_row = chat.format_conversations(turns_df).filter("conv_id = 0").first()
    assert {row.conv_id for row in parts} == {0} and len(
        {row.task for row in parts}
    ) > 2
    assert len(formatted) - len(parts) == 39
    for column in ("text", "ids", "loss_mask"):
        assert [element for row in parts for element in row[column]] == list(
            unsplit_row[column]
        )


def test_empty_input_returns_no_conversations():
    assert collect_rows(chat.format_conversations(make_turns_df([]))) == []
