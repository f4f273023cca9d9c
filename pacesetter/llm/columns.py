"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    octet_length,
    regexp_extract_all,
    split,
    transform,
)

MIN_LONG, MAX_LONG = -(2**63), 2**63 - 1

# Words are delimited by ASCII whitespace. Java regex matches an explicit character list much faster than ranges.
WORD_PATTERN = r"[^ \t\n\x0B\f\r]++"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def matches(text: Column, pattern: str) -> Column:
    """Extract all regex matches from a string, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def byte_size(text: Column | str) -> Column:
    """Return the UTF-8 byte length of a string, or 0 for null."""
    return octet_length(null_to_empty(text)).cast("bigint")


def null_to_max(value: Column | str) -> Column:
    """Replace null with `MAX_LONG` to make an integer column a non-null sort or join key."""
    return coalesce(value, lit(MAX_LONG))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    An intermediate column doesn't guarantee this. The optimizer may inline its expression into a filter or into a
    lambda, where it is re-evaluated for every array element.
    """
    return transform(array(value), lambda x: body(x))[0]


def constant_array(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array of at least one number, using a single JVM call instead of one per element.

    Spark constant-folds it into a literal, except on DataFrames created from local data. Bind a large constant with
    `let` before using it for every element of a long array.
    """
    return split(lit(",".join(map(str, values))), ",").cast(f"array<{element_type}>")
