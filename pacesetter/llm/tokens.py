"""Byte-level BPE tokenizers, and an encoder that tokenizes each distinct word only once."""

from __future__ import annotations

import os
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from pacesetter.llm.arrays import WordBatch, lengths_to_offsets, from_blobs, to_blobs

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Possible lead bytes of a whitespace character in UTF-8.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]

_WORDS_PER_RUN, _RUNS_PER_CALL = 16, 32

# Size limit of the per-worker cache of words and their token ids. Uncached words are re-encoded in each batch.
_CACHE_BYTES = 32 << 20


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Load a tokenizer from a `tokenizers` JSON file, defaulting to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("name a tokenizer file, or set TOKENIZER_DIR")
    tokenizer = Tokenizer.from_file(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes for a byte-level tokenizer. Use `take` on it to decode in bulk.

    A byte-level vocabulary represents printable bytes as themselves and all others as code points from 256 upward.
    """
    unprintable = sorted(set(range(256)) - set(map(ord, ByteLevel.alphabet())))
    byte_decoder = dict(enumerate(unprintable, 256))
    added_tokens = tokenizer.get_added_tokens_decoder()
    table = [b""] * tokenizer.get_vocab_size()
    for token, token_id in tokenizer.get_vocab().items():
        table[token_id] = (
            token.encode()
            if token_id in added_tokens
            else token.translate(byte_decoder).encode("latin-1")
        )
    return pa.array(table, pa.large_binary())


class EncodedBatch(NamedTuple):
    """Concatenated token `ids` for a batch of texts, with the token `counts` per text and the source `words`."""

    ids: np.ndarray
    counts: np.ndarray
    words: WordBatch


class BulkEncoder:
    """Produces the same ids as `tokenizer.encode(text, add_special_tokens=False)`, several times faster.

    A byte-level tokenizer never merges across the start of a word, so texts can be split there and each distinct
    piece encoded once. The tokenizer is broadcast, so executors don't need its file. Each worker caches encoded
    pieces in its copy of the broadcast value, so they are reused across batches and freed with the tokenizer.
    """

    def __init__(self, spark: SparkSession, tokenizer: Tokenizer):
        pre_tokenizer = tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        added_tokens = tokenizer.get_added_tokens_decoder()
        spans_words = any(
            token.lstrip or token.rstrip or set(token.content) & set(" \n.,")
            for token in added_tokens.values()
        )
        if not is_supported or spans_words or tokenizer.normalizer is not None:
            raise ValueError(
                "the tokenizer must be byte-level BPE that keeps the text as it is and splits at words"
            )
        token_lengths = pc.binary_length(token_bytes(tokenizer)).to_numpy()
        self._shared = spark.sparkContext.broadcast((tokenizer, token_lengths, []))
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = False

    def encode(self, texts: pa.Array) -> EncodedBatch:
        """Encode a batch of texts, which must not contain nulls."""
        words = self._cut(texts)
        id_lists = self._ids_of(words.vocabulary).take(words.codes)
        counts = np.diff(id_lists.offsets.to_numpy()[lengths_to_offsets(words.counts)])
        return EncodedBatch(id_lists.flatten().to_numpy(), counts, words)

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's starting byte offset in the decoded text, followed by the last token's end offset."""
        _, token_lengths, _ = self._shared.value
        return lengths_to_offsets(token_lengths[ids])

    def _cut(self, texts: pa.Array) -> WordBatch:
        """Split before a word's leading space, and between a lowercase ASCII letter and a period, comma or newline."""
        content, lengths = from_blobs(texts, np.uint8)
        text_bounds = lengths_to_offsets(lengths)
        left, right = content[:-1], content[1:]
        is_boundary = np.zeros(len(content) + 1, bool)
        spaces = np.flatnonzero(left == ord(" "))
        is_boundary[spaces[self._starts_word[right[spaces]]]] = True
        delimiters = np.flatnonzero(
            (right == ord(".")) | (right == ord(",")) | (right == ord("\n"))
        )
        is_boundary[
            delimiters[(left[delimiters] >= ord("a")) & (left[delimiters] <= ord("z"))]
            + 1
        ] = True
        is_boundary[text_bounds] = True
        piece_bounds = np.flatnonzero(is_boundary)
        pieces = to_blobs(content, piece_bounds).dictionary_encode()
        counts = np.diff(np.searchsorted(piece_bounds, text_bounds))
        return WordBatch(
            pieces.indices.to_numpy(), pieces.dictionary.cast(pa.string()), counts
        )

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, encoding only this worker's cache misses. Pieces must be distinct."""
        _, _, cache = self._shared.value
        hit_indices = []
        id_lists = []
        is_miss = np.ones(len(pieces), bool)
        for batch in cache:
            indices = pc.index_in(batch["piece"], value_set=pieces)
            hit_indices.append(indices.drop_null().to_numpy())
            id_lists.append(batch["ids"].filter(indices.is_valid()))
            is_miss[hit_indices[-1]] = False
        misses = pieces.filter(is_miss)
        new_entries = pa.record_batch(
            {"piece": misses, "ids": self._encode_each(misses)}
        )
        if sum(batch.nbytes for batch in (*cache, new_entries)) <= _CACHE_BYTES:
            cache[:] = [pa.concat_batches([*cache, new_entries])]
        order = np.argsort(np.concatenate([*hit_indices, np.flatnonzero(is_miss)]))
        return pa.concat_arrays([*id_lists, new_entries["ids"]]).take(order)

    def _encode_each(self, pieces: pa.Array) -> pa.Array:
        """Run the tokenizer and return a list of token ids for each piece."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer, _, _ = self._shared.value
        runs = self._joined(pieces).to_numpy(zero_copy_only=False).tolist()
        batches = (
            runs[start : start + _RUNS_PER_CALL]
            for start in range(0, len(runs), _RUNS_PER_CALL)
        )
        encodings = (
            tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            for batch in batches
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for [encoding] in encodings), np.uint32
        )
        bounds = np.searchsorted(
            self.offsets(ids), lengths_to_offsets(pc.binary_length(pieces).to_numpy())
        )
        return pa.LargeListArray.from_arrays(bounds, ids)

    def _joined(self, pieces: pa.Array) -> pa.Array:
        """Concatenate pieces into short runs to amortize the tokenizer's per-input overhead.

        Pieces are joined only before a word's leading space.
        """
        content, lengths = from_blobs(pieces, np.uint8)
        bounds = lengths_to_offsets(lengths)
        multibyte = np.flatnonzero(lengths > 1)
        can_join = (content[bounds[multibyte]] == ord(" ")) & self._starts_word[
            content[bounds[multibyte] + 1]
        ]
        return to_blobs(
            content,
            np.delete(bounds, multibyte[can_join & (multibyte % _WORDS_PER_RUN > 0)]),
        ).cast(pa.string())
