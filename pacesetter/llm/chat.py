"""Chat formatting for training data, with a loss mask aligned by token offsets.

Each conversation is rendered in full and tokenized once, so its tokens match what the model will see. The spans of
the turns to train on are then mapped to tokens by binary search. The template for a turn is

    <|im_start|>role<|im_sep|>text<|im_end|>

Each marker is a single special token, so no token crosses a text boundary. Marker-like prefixes in roles and texts
are escaped with a backslash before the pipe character, which `unescape` removes.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from pacesetter.llm.arrays import (
    rebatch_by_weight,
    lengths_to_offsets,
    find_run_offsets,
    span_indices,
    to_blobs,
    with_boundary_keys,
)
from pacesetter.llm.columns import byte_size, null_to_max, null_to_empty
from pacesetter.llm.ranges import MAX_SIZE_FACTOR, plan_ranges
from pacesetter.llm.tokens import BulkEncoder, load_tokenizer

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (START, SEPARATOR, END))), re.DOTALL
)

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)


class Turn(NamedTuple):
    role: str
    text: str


def escape_markers(text: str) -> str:
    """Reversibly escape chat markers in a string."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Reverse `escape_markers`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def parse_turns(formatted: str) -> list[Turn]:
    """Parse a formatted conversation back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def load_chat_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer and register the markers as special tokens. Missing markers get the next available IDs."""
    tokenizer = load_tokenizer(path)
    tokenizer.add_special_tokens([START, SEPARATOR, END])
    return tokenizer


def format_conversations(
    turns_df: DataFrame,
    trained_roles: Collection[str] = ("assistant",),
    train_on_end: bool = False,
    tokenizer_path: str | None = None,
    part_bytes: int = 6 << 20,
) -> DataFrame:
    """Build each conversation's `text`, `ids` and `loss_mask` from rows of `conv_id`, `turn`, `role` and `text`.

    Each conversation normally produces one row with `whole` set to true. Conversations of roughly `part_bytes` or
    more are split across tasks into multiple rows at turn boundaries. Concatenating those rows in `part` order
    gives the unsplit result.

    Null roles and texts are treated as empty strings. Null turn numbers sort last, and ties are broken by role and
    text. Duplicate rows are preserved. Rows with a null `conv_id` form one conversation. Empty input produces empty
    output, and extra columns are ignored.

    Args:
        trained_roles: the roles whose text contributes to the loss.
        train_on_end: whether the end marker of those turns also contributes to the loss.
    """
    encoder = BulkEncoder(turns_df.sparkSession, load_chat_tokenizer(tokenizer_path))
    records_df = turns_df.select(
        col("conv_id").cast("bigint"),
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
        xxhash64(col("conv_id").cast("bigint")).alias("key"),
        null_to_max("turn").alias("tie"),
        (byte_size("role") + byte_size("text") + len(START + SEPARATOR + END)).alias(
            "size"
        ),
    )
    ranges = plan_ranges(records_df, part_bytes)
    spread_keys = ranges.spread_keys()

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_weight(
            batches, "size", MAX_SIZE_FACTOR * part_bytes, together="key"
        )
        for batch_index, (batch, boundary_keys) in enumerate(
            with_boundary_keys(rebatched)
        ):
            conv_offsets = find_run_offsets(batch["key"].to_numpy())
            first_rows = batch.take(conv_offsets[:-1])
            is_whole = ~np.isin(first_rows["key"], list(boundary_keys | spread_keys))
            part_ids = np.where(
                is_whole, 0, (batch["range"][0].as_py() << 32) + batch_index
            )
            turns = map(Turn, batch["role"].to_pylist(), batch["text"].to_pylist())
            content, turn_offsets, loss_spans = _render_turns(
                turns, trained_roles, train_on_end
            )

            texts = to_blobs(content, turn_offsets[conv_offsets]).cast(pa.string())
            token_ids, token_counts, _ = encoder.encode(texts)
            token_arrays = (
                token_ids.astype(np.int32),
                loss_mask(encoder.offsets(token_ids), loss_spans),
            )
            list_cols = (
                pa.ListArray.from_arrays(lengths_to_offsets(token_counts), values)
                for values in token_arrays
            )
            yield pa.record_batch(
                [first_rows["conv_id"], part_ids, is_whole, texts, *list_cols],
                schema=_FORMATTED_SCHEMA,
            )

    return ranges.deal(records_df, "role", "text").mapInArrow(
        format_partition, from_arrow_schema(_FORMATTED_SCHEMA)
    )


def loss_mask(offsets: np.ndarray, loss_spans: np.ndarray) -> np.ndarray:
    """Flag the tokens that overlap any (start, end) row of `loss_spans`. Consecutive `offsets` delimit each token."""
    start_indices = np.searchsorted(offsets[1:], loss_spans[:, 0], "right")
    end_indices = np.searchsorted(offsets[:-1], loss_spans[:, 1], "left")
    mask = np.zeros(len(offsets) - 1, bool)
    mask[span_indices(start_indices, end_indices - start_indices)] = True
    return mask


def _render_turns(
    turns: Iterable[Turn], trained_roles: Collection[str], train_on_end: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Render turns and return the concatenated bytes, the turn offsets (including the end) and the loss spans."""
    content = bytearray()
    offsets = [0]
    loss_spans = []
    for role, text in turns:
        content += f"{START}{escape_markers(role)}{SEPARATOR}".encode()
        start = len(content)
        content += f"{escape_markers(text)}{END}".encode()
        offsets.append(len(content))
        if role in trained_roles:
            loss_spans.append((start, len(content) - (0 if train_on_end else len(END))))
    return (
        np.frombuffer(content, np.uint8),
        np.array(offsets),
        np.array(loss_spans, np.int64).reshape(-1, 2),
    )
