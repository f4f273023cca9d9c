"""Helpers for creating trial stores from a data directory and simulating basket edits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from pacesetter.operators.baskets import members
from pacesetter.operators.feed import fetched_before
from pacesetter.operators.unions import labelled_union
from pacesetter.sources.tables import table_paths
from pacesetter.storage.store import Store
from pacesetter.streaming.ingest import FeedIngest
from pacesetter.streaming.replay import replay, resume


def create_trial_store(spark: SparkSession, data_dir: str, *table_names: str) -> Store:
    """Create a scratch store with the named tables seeded from the data directory. Other tables start empty."""
    return Store.in_scratch(spark, table_paths(data_dir, *table_names))


def read_inserted_history(store: Store) -> dict[str, DataFrame]:
    """Read the prices and dividends that loads inserted into a trial store, keyed by table name."""
    return {"prices": store.prices.appended(), "dividends": store.dividends.appended()}


def simulate_basket_edit(
    store: Store,
    old_baskets: DataFrame,
    new_baskets: DataFrame,
    feed: DataFrame,
    edited_at: dt.datetime,
) -> DataFrame:
    """Stream a feed with `old_baskets`, restart with `new_baskets` at `edited_at`, and restart again at the end.

    Returns one row per ticker in either set, with its `change`, load start date, inserted row counts and last date.
    """
    replay(
        FeedIngest(store, old_baskets),
        feed.filter(fetched_before(edited_at)),
        "fetched_at",
        deliveries=2,
    )
    new_ingest = FeedIngest(store, new_baskets)
    replay(
        new_ingest, feed.filter(~fetched_before(edited_at)), "fetched_at", deliveries=2
    )
    resume(new_ingest)
    sources = {
        "before": members(old_baskets),
        "after": members(new_baskets),
        "stored": store.prices.read(),
        **read_inserted_history(store),
    }
    change_expr = "CASE WHEN every(fact <> 'before') THEN 'added' WHEN every(fact <> 'after') THEN 'removed' ELSE 'kept' END"
    ticker_stats = (
        labelled_union("fact", sources)
        .groupBy("ticker")
        .agg(
            expr(f"{change_expr} AS change"),
            *(
                expr(f"count_if(fact = '{name}') AS {name}_added")
                for name in ("prices", "dividends")
            ),
            expr("max(snap_date) FILTER (WHERE fact = 'stored') AS last_date"),
        )
    )
    member_stats = ticker_stats.join(new_ingest.read_starts.read(), "ticker")
    return member_stats.select(
        "ticker", "change", "read_from", "prices_added", "dividends_added", "last_date"
    )
