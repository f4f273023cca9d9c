"""Store initialization and seeding from existing tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pacesetter.functions.dates import ntz_to_date
from pacesetter.functions.numbers import finite_or_null
from pacesetter.operators.unions import labelled_union
from pacesetter.session import run_concurrently
from pacesetter.storage.store import Store

# Tables created at initialization, mapped to their (date column, main value column).
HISTORY_TABLES = {
    "prices": ("snap_date", "close"),
    "dividends": ("snap_date", "amount"),
    "return_snapshots": ("pulled_at", "return_frac"),
}


def initialize_store(store: Store) -> None:
    """Create the store and its history tables if they don't exist. Existing tables are validated and preserved."""
    store.folder.create()
    for name in HISTORY_TABLES:
        store.table(name).create()


def append_batches(
    store: Store, batches: Mapping[str, DataFrame], label: str = ""
) -> None:
    """Append each batch to its named table unchanged. Nothing is written if any batch fails schema validation."""
    validated = {name: store.table(name).check(df) for name, df in batches.items()}
    run_concurrently(
        store.spark,
        *(
            partial(store.table(name).append, df, label)
            for name, df in validated.items()
        ),
    )


def summarize_history_tables(store: Store) -> DataFrame:
    """Return the row count, date range, and count and maximum of finite values per history table and ticker."""

    def read_dated_values(name: str, date_col: str, value_col: str) -> DataFrame:
        df = store.table(name).read()
        return df.select(
            "ticker",
            ntz_to_date(date_col).alias("day"),
            finite_or_null(value_col).alias("value"),
        )

    values_by_table = {
        name: read_dated_values(name, *columns)
        for name, columns in HISTORY_TABLES.items()
    }
    return (
        labelled_union("table_name", values_by_table)
        .groupBy("table_name", "ticker")
        .agg(
            expr("count(*) AS row_count"),
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
            expr("count(value) AS finite_values"),
            expr("max(value) AS max_value"),
        )
    )
