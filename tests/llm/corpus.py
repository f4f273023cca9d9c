"""Synthetic texts and DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.samples import make_df

VOCABULARY = [
    "".join(letters) for letters in product("bdklmnrst", "aeiou", "bdklmnrst", "aeiou")
]
COMMON_WORDS = ["the", "of", "and", "a", "to"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\tTHREE\n\n",
    " leading and trailing ",
    "no break   wide　space \u0085next",
    "Émile's café, naïve; 日本語のテキスト 😀👩‍👩‍👧 \x00 end.",
    "it's we'll ... , . \n . 12,345.67 a.b,c\nd <|endoftext|>  <|endoftext|>x",
]

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = (
    "key tie size range row digest bytes doc line leaf shape tokens count copies weight target node load score "
    "trusted numbers stays part salt parent child col pos original n_words"
).split()


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        rng.choice(COMMON_WORDS if rng.random() < 0.25 else VOCABULARY)
        for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Return the text with randomly chosen words replaced or deleted."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = rng.choice([[], [rng.choice(VOCABULARY)]])
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows."""
    return make_df("doc_id BIGINT, text STRING", list(rows))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(f"my {name}")
            for name in CLASHING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|InPandas|InArrow|CartesianProduct|NestedLoop|SinglePartition",
        get_physical_plan(df),
    )
