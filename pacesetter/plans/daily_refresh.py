"""The daily refresh: load what the feed has that is new, and report on each basket that has entered a new month.

Merging moves the watermarks, and a run that stopped after that would no longer see a month begin. So a run first
stores how far each ticker reached, and that opening holds for every restart until some run has finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pacesetter import schemas
from pacesetter.operators import watermarks
from pacesetter.operators.merges import first_offers
from pacesetter.plans import loading, summaries
from pacesetter.plans.notices import notice_on_failure
from pacesetter.plans.reporting import write_monthly_reports
from pacesetter.schemas import REPORT_KEY
from pacesetter.sources.tables import list_landed, read_landed
from pacesetter.storage.scratch import materialize
from pacesetter.storage.store import Store


def refresh(
    store: Store, baskets_df: DataFrame, feed: DataFrame | str, run_id: str
) -> DataFrame:
    """Run the refresh and return each basket's watermarks, plus its leader if a report was written.

    Args:
        feed: the landing directory or a DataFrame of feed rows. For a directory, files processed by the last
            completed run are skipped, unless a ticker is new or must be read from an earlier date.
        run_id: the scheduler's ID for this run, such as its date. Rerunning a completed run is a no-op.
    """
    with notice_on_failure(store, "daily refresh"):
        if (outcome_df := store.refresh_outcomes.written(run_id)) is not None:
            return outcome_df
        return store.refresh_outcomes.append(
            run_refresh_steps(store, baskets_df, feed, run_id), run_id
        )


def run_refresh_steps(
    store: Store, baskets_df: DataFrame, feed: DataFrame | str, run_id: str
) -> DataFrame:
    """Run the steps of `refresh` without marking the run complete. Rerunning adds no rows or reports."""
    load(store, baskets_df, feed, run_id)
    return report(store, baskets_df)


def load(
    store: Store, baskets_df: DataFrame, feed: DataFrame | str, run_id: str
) -> None:
    """Stage the feed and merge it into the history tables."""
    stage_feed(store, baskets_df, feed, run_id)
    loading.for_each_target(store, merge)


def stage_feed(
    store: Store, baskets_df: DataFrame, feed: DataFrame | str, run_id: str
) -> None:
    """Purge staging, then stage the first version of each bar and dividend from the overlap window onward."""
    if all(
        target.staging.written(run_id) is not None
        for target in loading.targets(store).values()
    ):
        return
    starts_df = store.refresh_starts.replace(
        watermarks.read_starts(baskets_df, _get_initial_last_dates(store)), run_id
    )
    recent_df = (
        _read_unprocessed_feed(store, feed, starts_df, run_id)
        if isinstance(feed, str)
        else loading.filter_recent_feed(feed, starts_df)
    )

    def stage_target(target: loading.LoadTarget) -> None:
        loading.quarantine_undated_rows(target)
        retained_df = loading.filter_retained_staging_rows(
            target.staging.read()
        ).filter("snap_date IS NOT NULL")
        target.staging.replace(
            first_offers(target.offers(recent_df)).unionByName(retained_df), run_id
        )

    loading.for_each_target(store, stage_target)


def merge(target: loading.LoadTarget) -> None:
    """Insert the rows staged by `stage_feed` that are missing from the target table."""
    loading.insert_missing(target, target.staging.read())


def report(store: Store, baskets_df: DataFrame) -> DataFrame:
    """Write reports for baskets that rolled over to a new month, and return the outcome for every basket."""
    rollovers_df = watermarks.rollovers(
        baskets_df, _get_initial_last_dates(store), store.load_prices.read()
    )
    report_month = expr("IF(rolled_over, trunc(watermark_after, 'month'), NULL)")
    rollovers_df = materialize(
        rollovers_df.withColumn("report_month", report_month), "moves"
    )
    write_monthly_reports(
        store, baskets_df, rollovers_df.filter("rolled_over").select(REPORT_KEY)
    )
    return rollovers_df.join(store.monthly_reports.read(), REPORT_KEY, "left").select(
        *schemas.REFRESH_OUTCOMES.names
    )


def _read_unprocessed_feed(
    store: Store, landing_dir: str, starts_df: DataFrame, run_id: str
) -> DataFrame:
    """Read landed rows from each ticker's start date onward, skipping those covered by the last completed run."""
    spark = store.spark
    last_run_id = store.refresh_outcomes.last_label()
    files_df = store.refresh_files.replace(list_landed(spark, landing_dir), run_id)
    processed_files_df = store.refresh_files.written(last_run_id)
    previous_starts_df = store.refresh_starts.written(last_run_id)
    full_feed_df = read_landed(spark, landing_dir, "market_feed")
    if processed_files_df is None:
        return loading.filter_recent_feed(full_feed_df, starts_df)

    new_paths = [
        file.path
        for file in files_df.join(
            processed_files_df, files_df.columns, "left_anti"
        ).collect()
    ]
    comparison_df = starts_df.join(
        previous_starts_df.selectExpr("ticker", "read_from AS former", "true AS known"),
        "ticker",
        "left",
    )
    backfill_starts_df = comparison_df.filter(
        "known IS NULL OR coalesce(read_from < former, former IS NOT NULL)"
    )
    backfill_df = loading.filter_recent_feed(
        full_feed_df,
        materialize(backfill_starts_df.select(starts_df.columns), "starts"),
    )
    return loading.filter_recent_feed(
        read_landed(spark, new_paths, "market_feed"), starts_df
    ).unionByName(backfill_df)


def _get_initial_last_dates(store: Store) -> DataFrame:
    """Return each ticker's last date, checkpointed at the start of the first attempt after the last completed run."""
    label = f"after-{store.refresh_outcomes.version()}"
    if (checkpoint_df := store.refresh_openings.written(label)) is not None:
        return checkpoint_df
    return store.refresh_openings.replace(
        watermarks.last_dates(summaries.month_ends(store)), label
    )
