"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pacesetter.queries import (
    baskets,
    downloads,
    feed,
    leaders,
    loads,
    lookups,
    market,
    quality,
    quotes,
    returns,
    streams,
    study,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    returns,
    lookups,
    leaders,
    baskets,
    market,
    study,
    quotes,
    feed,
    quality,
    downloads,
    loads,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic module, keyed by name and ordered by topic."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
