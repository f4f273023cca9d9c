"""Corpus table schemas, and helpers to read tables, materialize results and join decisions back to their rows."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct

from pacesetter.operators.skew import is_small
from pacesetter.session import session_settings
from pacesetter.storage.scratch import materialize

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `<table_name>.parquet` from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def settle(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the result of a large shuffle and have Spark clean up the shuffle files immediately."""
    with session_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows, purpose)


def join_decisions(
    rows: DataFrame, join_keys: Mapping[str, Column], decisions: DataFrame
) -> DataFrame:
    """Left join wide rows to a narrow decisions table, nesting each input row in a `row` struct.

    The struct prevents column name collisions. The rows are not shuffled if the decisions are small enough to
    broadcast. Otherwise a shuffle hash join shuffles them once, without sorting.

    Args:
        join_keys: maps each key column of `decisions` to its expression over `rows`. Keys must be unique in
            `decisions`.
    """
    decisions = materialize(decisions, "decisions")
    keyed = rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in join_keys.items()),
    )
    return keyed.join(
        decisions if is_small(decisions) else decisions.hint("shuffle_hash"),
        list(join_keys),
        "left",
    )
