"""Trial runs of the history load and repair jobs. Several run twice to demonstrate idempotency."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, datediff, expr, product, when

from pacesetter.operators.merges import RETURN_KEY
from pacesetter.operators.returns import compute_trailing_returns
from pacesetter.operators.study import deduplicate_published_returns
from pacesetter.operators.unions import labelled_union
from pacesetter.plans import (
    daily_refresh,
    loading,
    repairs,
    reporting,
    setup,
    summaries,
)
from pacesetter.queries.trials import read_inserted_history, create_trial_store
from pacesetter.schemas import DAY_KEY, REPORT_KEY
from pacesetter.sources.tables import read_table, table_paths
from pacesetter.storage.scratch import materialize
from pacesetter.storage.store import Store

_RUN_ID = "trial"


def store_setup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an empty store, load the three history tables, initialize again, and return a summary by ticker."""
    store = Store.in_scratch(spark)
    setup.initialize_store(store)
    _copy_tables(store, data_dir, *setup.HISTORY_TABLES)
    setup.initialize_store(store)
    return setup.summarize_history_tables(store)


def append_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the snapshot log to a new table with schema validation, and read the table back."""
    return _copy_tables(
        Store.in_scratch(spark), data_dir, "return_snapshots"
    ).return_snapshots.read()


def purge_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge copies of both staging tables, and return the remaining rows, which have null or very old dates."""
    remaining = loading.purge_staging(
        _copy_tables(Store.in_scratch(spark), data_dir, "load_prices", "load_dividends")
    )
    return _union_history_values(
        "table_name", {f"load_{name}": df for name, df in remaining.items()}
    )


def merge_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of staged bars into a copy of the prices twice, and return the full table."""
    return _run_staged_merge(spark, data_dir, "prices")


def merge_dividends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge of staged dividends into a copy of the dividends twice, and return the full table."""
    return _run_staged_merge(spark, data_dir, "dividends")


def daily_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh from empty staging, rerun it, and return each basket's watermarks and leader.

    The first run does all its work but isn't recorded as finished, so the second merges and reports all over again.
    """
    store = create_trial_store(spark, data_dir, "prices", "dividends")
    baskets, (feed_path,) = (
        read_table(spark, data_dir, "baskets"),
        table_paths(data_dir, "market_feed").values(),
    )
    daily_refresh.run_refresh_steps(store, baskets, feed_path, _RUN_ID)
    return daily_refresh.refresh(store, baskets, feed_path, _RUN_ID)


def daily_refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a daily load that is interrupted between merges and restarted, and return the inserted rows.

    The load starts with stale rows in staging and stops after the price merge. This is the harder recovery case
    because the watermarks have already advanced.
    """
    store = create_trial_store(
        spark, data_dir, "prices", "dividends", "load_prices", "load_dividends"
    )
    baskets, (feed_path,) = (
        read_table(spark, data_dir, "baskets"),
        table_paths(data_dir, "market_feed").values(),
    )
    daily_refresh.stage_feed(store, baskets, feed_path, _RUN_ID)
    daily_refresh.merge(loading.targets(store)["prices"])

    restarted_store = Store(spark, store.folder.path, store.origins)
    daily_refresh.load(restarted_store, baskets, feed_path, _RUN_ID)
    return _union_history_values("target", read_inserted_history(restarted_store))


def report_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report catch-up twice, and return the leader of every report that was missing from the log."""
    store = create_trial_store(spark, data_dir, "prices", "dividends", "report_log")
    baskets = read_table(spark, data_dir, "baskets")
    reporting.catch_up_reports(store, baskets)
    reporting.catch_up_reports(store, baskets)
    return store.monthly_reports.read().select(*REPORT_KEY, "leader", "return_pct")


def compact_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact prices to one valid row per ticker and day, and return them with their source row counts."""
    return repairs.compact_prices(create_trial_store(spark, data_dir, "prices"))


def upsert_restated_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert provider corrections into a copy of the prices twice, and return the bars changed by either run."""
    store = _copy_tables(Store.in_scratch(spark), data_dir, "prices")
    feed = read_table(spark, data_dir, "market_feed")
    changed = repairs.apply_corrections(store, feed).unionByName(
        repairs.apply_corrections(store, feed)
    )
    return changed.select(
        *DAY_KEY, "action", "replaced_rows", "old_close", "close", "close_adj", "volume"
    )


def backfill_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly returns, backfill from the full feed twice, and return those changed by either run."""
    store = create_trial_store(spark, data_dir, "prices", "dividends")
    feed = read_table(spark, data_dir, "market_feed")
    store.monthly_returns.replace(
        compute_trailing_returns(summaries.month_ends(store), store.dividends.read())
    )
    changed = repairs.backfill(store, feed).unionByName(repairs.backfill(store, feed))
    return changed.select(*RETURN_KEY, "action", "old_pct", "return_pct")


def repair_split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair unrecorded splits, and compare the stored, repaired and published 12-month returns that span a split.

    `split_date` is the date of the period's last split, and `split_factor` is the product of all its split factors.
    """
    store = create_trial_store(spark, data_dir, "prices", "dividends")
    published = read_table(spark, data_dir, "published_returns")
    stored_returns = compute_trailing_returns(
        store.prices.read(), store.dividends.read()
    )
    splits = repairs.repair_splits(store, published)
    repaired_returns = compute_trailing_returns(
        store.prices.read(), store.dividends.read()
    )
    issuer_returns = (
        deduplicate_published_returns(published)
        .withColumn("report_month", add_months("month", 1))
        .drop("month")
    )
    return (
        repaired_returns.join(splits, "ticker")
        .filter("split_date > start_date AND split_date <= end_date")
        .groupBy(*RETURN_KEY, col("return_pct").alias("repaired_pct"))
        .agg(
            F.max("split_date").alias("split_date"),
            product("factor").alias("split_factor"),
        )
        .join(
            stored_returns.selectExpr(*RETURN_KEY, "return_pct AS stored_pct"),
            RETURN_KEY,
        )
        .join(issuer_returns, RETURN_KEY, "left")
        .select(
            *RETURN_KEY,
            "split_date",
            "split_factor",
            "stored_pct",
            "repaired_pct",
            "published_pct",
        )
    )


def retire_tickers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive untracked tickers twice, and return each ticker's live and archived row counts and watermark lag."""
    store = create_trial_store(spark, data_dir, "prices", "dividends")
    baskets = read_table(spark, data_dir, "baskets")
    repairs.archive_untracked_tickers(store, baskets)
    repairs.archive_untracked_tickers(store, baskets)
    names = ("live_prices", "live_dividends", "archived_prices", "archived_dividends")
    ticker_stats = (
        labelled_union(
            "place",
            {name: store.table(name.removeprefix("live_")).read() for name in names},
        )
        .groupBy("ticker")
        .agg(
            expr("bool_or(startswith(place, 'archived')) AS retired"),
            *(expr(f"count_if(place = '{name}') AS {name}") for name in names),
            expr(
                "max(snap_date) FILTER (WHERE endswith(place, 'prices')) AS last_date"
            ),
        )
    )
    ticker_stats = materialize(ticker_stats, "tickers")
    lag_days = datediff(
        ticker_stats.filter("NOT retired").agg(F.min("last_date")).scalar(), "last_date"
    ).cast("bigint")
    return ticker_stats.withColumn(
        "held_back_days", when(lag_days < 0, 0).otherwise(lag_days)
    )


def _copy_tables(store: Store, data_dir: str, *names: str) -> Store:
    setup.append_batches(
        store, {name: read_table(store.spark, data_dir, name) for name in names}
    )
    return store


def _run_staged_merge(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    store = _copy_tables(
        create_trial_store(spark, data_dir, f"load_{name}"), data_dir, name
    )
    target = loading.targets(store)[name]
    loading.merge_staged(target)
    loading.merge_staged(target)
    return target.table.read()


def _union_history_values(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    return labelled_union(label_col, tables).selectExpr(
        label_col, *DAY_KEY, "coalesce(close, amount) AS value"
    )
