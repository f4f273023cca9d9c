"""Maintenance jobs for what insert-only loads don't handle: duplicates, corrections, gaps, splits, untracked funds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pacesetter.operators import merges, splits
from pacesetter.operators.baskets import get_tracked_tickers
from pacesetter.operators.feed import get_latest_bars
from pacesetter.operators.returns import compute_trailing_returns
from pacesetter.operators.skew import salted_join
from pacesetter.plans.loading import (
    LoadTarget,
    for_each_target,
    load_feed,
    targets,
    upsert,
)
from pacesetter.plans.notices import notice_on_failure
from pacesetter.plans.summaries import month_ends
from pacesetter.schemas import DAY_KEY
from pacesetter.session import run_concurrently
from pacesetter.storage.scratch import materialize
from pacesetter.storage.store import Store


def compact_prices(store: Store) -> DataFrame:
    """Deduplicate stored prices to one valid row per ticker and day. Return them with each key's `source_rows` count.

    Invalid rows and duplicate key counts are recorded first, as an audit trail.
    """
    with notice_on_failure(store, "compaction"):
        prices_df = store.prices.read()
        label = f"prices-{store.prices.version()}"
        key_counts_df = (
            prices_df.filter("snap_date IS NOT NULL")
            .groupBy(DAY_KEY)
            .agg(expr("count(*) AS source_rows"))
        )
        key_counts_df, _ = run_concurrently(
            store.spark,
            lambda: store.compacted_keys.append(
                key_counts_df.filter("source_rows > 1"), label
            ),
            lambda: store.unusable_prices.append(
                prices_df.filter(~merges.is_usable()), label
            ),
        )
        compacted_df = store.prices.replace(merges.compacted_bars(prices_df))
        return compacted_df.join(key_counts_df, DAY_KEY, "left").fillna(
            {"source_rows": 1}
        )


def apply_corrections(store: Store, feed_df: DataFrame) -> DataFrame:
    """Upsert the feed's latest version of each bar, and return the bars that were inserted or updated."""
    with notice_on_failure(store, "price correction"):
        stored_df = store.prices.read(store.prices.months_of(feed_df))
        incoming_df = targets(store)["prices"].in_stored_units(get_latest_bars(feed_df))
        corrections_df = materialize(
            merges.price_corrections(incoming_df, stored_df), "corrections"
        )
        upsert(store.prices, corrections_df, DAY_KEY)
        return corrections_df


def update_monthly_returns(store: Store) -> DataFrame:
    """Recompute monthly returns from the history, then upsert and return the new or changed rows."""
    recomputed_df = compute_trailing_returns(month_ends(store), store.dividends.read())
    changes_df = materialize(
        merges.return_changes(recomputed_df, store.monthly_returns.read()), "changes"
    )
    upsert(store.monthly_returns, changes_df, merges.RETURN_KEY)
    return changes_df


def backfill(store: Store, feed_df: DataFrame) -> DataFrame:
    """Backfill missing history from the full feed, including untracked tickers, then run `update_monthly_returns`."""
    with notice_on_failure(store, "backfill"):
        load_feed(store, feed_df)
        return update_monthly_returns(store)


def repair_splits(store: Store, published_df: DataFrame) -> DataFrame:
    """Back-adjust prices and dividends for every split confirmed by published returns, and return the splits.

    Only the affected tickers' pre-split months are rewritten. Later loads adjust incoming rows for the same splits.

    An adjustment must not be applied twice. The splits are therefore first saved as pending, under a label that also
    marks each table as adjusted, and are appended to `unit_splits` last. A restart resumes the pending splits instead
    of detecting new ones.
    """
    with notice_on_failure(store, "split repair"):
        label = f"split-repair-after-{store.unit_splits.version()}"
        splits_df = store.pending_splits.written(label)
        if splits_df is None:
            splits_df = splits.find_splits(
                store.prices.read(), store.dividends.read(), published_df
            )
            splits_df = materialize(splits.filter_confirmed_splits(splits_df), "splits")
            if splits_df.isEmpty():
                return splits_df
            store.pending_splits.replace(splits_df, label)
        cutoffs_df = splits_df.groupBy("ticker").agg(
            expr("last_day(max(split_date) - 1) AS through")
        )

        def adjust_target(target: LoadTarget) -> None:
            affected_df = salted_join(
                target.table.read(), cutoffs_df, ["ticker"]
            ).filter("snap_date <= through")
            target.table.replace_keys(
                splits.adjust_for_splits(affected_df.drop("through"), splits_df), label
            )

        for_each_target(store, adjust_target)
        return store.unit_splits.append(splits_df, label)


def archive_untracked_tickers(store: Store, baskets_df: DataFrame) -> None:
    """Move all rows for tickers that are not in any basket to the archive tables, unchanged.

    Rows are archived before they are deleted, labelled with the source table's version. A restart after archiving
    therefore only deletes them, and a run that finds no such rows writes nothing.
    """
    with notice_on_failure(store, "retirement"):
        tracked_df = materialize(
            get_tracked_tickers(baskets_df).select("ticker"), "listed"
        )

        def archive_target(target: LoadTarget) -> None:
            source_table = target.table
            archive_table = store.table(f"archived_{target.table.folder.name}")
            label = f"from-{source_table.version()}"
            untracked_df = salted_join(
                source_table.read(), tracked_df, ["ticker"], "left_anti"
            )
            if archive_table.written(label) is not None or not untracked_df.isEmpty():
                archived_tickers_df = (
                    archive_table.append(untracked_df, label)
                    .select("ticker")
                    .distinct()
                )
                source_table.replace(
                    salted_join(
                        source_table.read(),
                        archived_tickers_df,
                        ["ticker"],
                        "left_anti",
                    )
                )

        for_each_target(store, archive_target)
