"""Shared load steps: staging, insert-only merges and upserts."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnull

from pacesetter.operators import splits, watermarks
from pacesetter.operators.feed import dividend_rows, price_rows
from pacesetter.operators.merges import missing_rows
from pacesetter.operators.skew import salted_join
from pacesetter.session import run_concurrently
from pacesetter.storage.store import Store
from pacesetter.storage.table import StoredTable, empty_dataframe

Result = TypeVar("Result")

# Purging a staging table deletes the rows dated after this cutoff.
STAGING_CUTOFF = dt.date(2000, 1, 1)

# Maximum number of batch rows whose tickers are broadcast during a merge.
MAX_BROADCAST_ROWS = 1_000_000

# Maximum number of tickers to push down as a scan filter. Above this, only the join filters by ticker.
MAX_PUSHED_TICKERS = 500


class LoadTarget(NamedTuple):
    """A history table, with the transform and supporting tables used to load it from the feed."""

    offers: Callable[[DataFrame], DataFrame]
    staging: StoredTable
    undated: StoredTable
    table: StoredTable
    splits: StoredTable

    def in_stored_units(self, rows: DataFrame) -> DataFrame:
        """Adjust incoming as-traded rows for the splits already applied to the stored history."""
        return (
            splits.adjust_for_splits(rows, self.splits.read())
            if self.splits.version()
            else rows
        )


def targets(store: Store) -> dict[str, LoadTarget]:
    """Return the price and dividend load targets, keyed by table name."""
    applied_splits = store.unit_splits
    return {
        "prices": LoadTarget(
            price_rows,
            store.load_prices,
            store.undated_prices,
            store.prices,
            applied_splits,
        ),
        "dividends": LoadTarget(
            dividend_rows,
            store.load_dividends,
            store.undated_dividends,
            store.dividends,
            applied_splits,
        ),
    }


def for_each_target(
    store: Store, step: Callable[[LoadTarget], Result]
) -> dict[str, Result]:
    """Run a step concurrently for prices and dividends, and return the results keyed by table name."""
    targets_by_name = targets(store)
    return dict(
        zip(
            targets_by_name,
            run_concurrently(
                store.spark,
                *(partial(step, target) for target in targets_by_name.values()),
            ),
        )
    )


def filter_recent_feed(feed: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Apply `watermarks.feed_since` with pushdown filters that skip most of the feed. Expects a materialized `starts_df`.

    One inactive or new ticker would make a global date bound useless. The feed is therefore read in two parts: from
    the typical start date onward for all tickers, and before that date for the few lagging ones.
    """
    typical_start, earliest_start, all_bounded = starts_df.selectExpr(
        "approx_percentile(read_from, 0.25)",
        "min(read_from)",
        "every(read_from IS NOT NULL)",
    ).first()
    snap_date = col("snap_date")
    recent_df = watermarks.feed_since(
        feed.filter(snap_date >= typical_start), starts_df
    )
    lagging_df = starts_df.filter(
        isnull("read_from") | (col("read_from") < typical_start)
    )
    tickers = [row.ticker for row in lagging_df.take(MAX_PUSHED_TICKERS + 1)]
    older_df = (
        feed.filter((snap_date < typical_start) | snap_date.isNull())
        if typical_start
        else feed
    )
    if all_bounded:
        older_df = older_df.filter(snap_date >= earliest_start)
    if len(tickers) <= MAX_PUSHED_TICKERS:
        older_df = older_df.filter(col("ticker").isin(tickers))
    return recent_df.unionByName(watermarks.feed_since(older_df, lagging_df))


def insert_missing(
    target: LoadTarget, batch: DataFrame, days: Mapping[dt.date, int] | None = None
) -> DataFrame:
    """Insert the batch's first record for each key missing from the table, and return those rows as stored.

    Existing rows are never updated, so the first write wins and the operation is idempotent. If no rows are missing,
    the table is unchanged. The batch is read several times, so it should be materialized.

    Args:
        days: the result of `count_rows_by_day` for the batch, if already computed.
    """
    days = count_rows_by_day(batch) if days is None else days
    if not days:
        return empty_dataframe(target.table.spark, target.table.schema)
    return target.table.append(
        find_new_rows(target, batch, days).drop("fetched_at"), months=months_of(days)
    )


def load_feed(store: Store, feed: DataFrame) -> dict[str, DataFrame]:
    """Run `insert_missing` for the feed's bars and dividends, and return the inserted rows keyed by table name."""
    daily_counts = count_rows_by_day(feed)
    return for_each_target(
        store, lambda target: insert_missing(target, target.offers(feed), daily_counts)
    )


def count_rows_by_day(rows: DataFrame) -> dict[dt.date, int]:
    """Count rows per non-null date. The result has one entry per day, so it is safe to collect."""
    return dict(rows.groupBy("snap_date").count().dropna().collect())


def months_of(days: Collection[dt.date]) -> list[dt.date]:
    """Return the sorted, distinct months that contain the given dates."""
    return sorted({day.replace(day=1) for day in days})


def find_new_rows(
    target: LoadTarget, batch: DataFrame, days: Mapping[dt.date, int]
) -> DataFrame:
    """Return the rows that `insert_missing` would insert, including their fetch timestamps."""
    return target.in_stored_units(
        missing_rows(batch, rows_near(target.table, batch, days))
    )


def rows_near(
    table: StoredTable, batch: DataFrame, days: Mapping[dt.date, int]
) -> DataFrame:
    """Return the stored rows that could share a key with the batch. `days` holds the batch's row count per date.

    A few new, late or lagging funds have much older rows, which shouldn't make a merge shuffle the full history. The
    scan is therefore filtered to the batch's dates, and on the sparsest dates also to the batch's tickers.
    """

    def filter_dates(rows: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
        date_literals = ", ".join(f"DATE '{day}'" for day in dates)
        return rows.filter(f"snap_date IN ({date_literals})" if dates else "false")

    days_by_count = sorted(days, key=days.get)
    num_sparse_days = bisect_right(
        list(accumulate(map(days.get, days_by_count))), MAX_BROADCAST_ROWS
    )
    sparse_days = days_by_count[:num_sparse_days]
    dense_days = days_by_count[num_sparse_days:]
    tickers_df = broadcast(filter_dates(batch, sparse_days).select("ticker").distinct())
    candidates_df = filter_dates(table.read(months_of(sparse_days)), sparse_days).join(
        tickers_df, "ticker", "left_semi"
    )
    return (
        candidates_df.unionByName(
            filter_dates(table.read(months_of(dense_days)), dense_days)
        )
        if dense_days
        else candidates_df
    )


def upsert(table: StoredTable, rows: DataFrame, key: Sequence[str]) -> None:
    """Upsert rows, which must be unique by key, replacing all matches. Only their tickers' months are rewritten."""
    months = table.months_of(rows)
    if months:
        unmatched_df = salted_join(
            table.read_keys(rows, months), rows.select(*key), key, "left_anti"
        )
        table.replace_keys(
            unmatched_df.unionByName(rows.select(*table.schema.names)), months=months
        )


def filter_retained_staging_rows(staged_df: DataFrame) -> DataFrame:
    """Return the staged rows that a purge retains: those undated or dated on or before `STAGING_CUTOFF`."""
    return staged_df.filter(isnull("snap_date") | (col("snap_date") <= STAGING_CUTOFF))


def purge_staging(store: Store) -> dict[str, DataFrame]:
    """Purge both staging tables and return the retained rows, keyed by target name."""
    return for_each_target(
        store,
        lambda target: target.staging.replace(
            filter_retained_staging_rows(target.staging.read())
        ),
    )


def quarantine_undated_rows(target: LoadTarget) -> None:
    """Copy staged rows with a null date, which can't be merged, to the quarantine table for review."""
    if (version := target.staging.version()) or target.staging.origin:
        target.undated.append(
            target.staging.read().filter("snap_date IS NULL"),
            label=f"staging-{version}",
        )


def merge_staged(target: LoadTarget) -> DataFrame:
    """Run an insert-only merge from staging into the history table, and return the inserted rows."""
    quarantine_undated_rows(target)
    return insert_missing(target, target.staging.read())
