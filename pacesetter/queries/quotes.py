"""Queries on provider-quoted returns: quote pages, the snapshot log and their two reporting jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pacesetter.operators import quotes, ranking
from pacesetter.operators.baskets import members
from pacesetter.plans import quoted_returns
from pacesetter.plans.notices import utc_now
from pacesetter.queries.returns import trailing_total_return
from pacesetter.queries.trials import create_trial_store
from pacesetter.sources.tables import read_table, read_tables
from pacesetter.storage.store import Store


def extract_page_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ticker and quoted one-year return from each archived page."""
    return quotes.parse_page_returns(read_table(spark, data_dir, "quote_pages"))


def page_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's pages by parse status and failure reason to detect provider layout changes."""
    return quotes.summarize_page_health(read_table(spark, data_dir, "quote_pages"))


def stamp_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows a pull would append to the log: each tracked fund's current return, with a shared timestamp."""
    baskets, pages = read_tables(spark, data_dir, "baskets", "quote_pages")
    return quotes.to_log_rows(
        quoted_returns.current_pages(baskets, pages), _get_pull_time(pages)
    )


def tracked_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshot history of the funds in the current pull, excluding funds that are no longer tracked."""
    pages = quoted_returns.current_pages(
        *read_tables(spark, data_dir, "baskets", "quote_pages")
    )
    return quotes.get_ticker_history(_read_snapshot_log(spark, data_dir), pages)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Get the latest logged return for each fund."""
    return quotes.get_latest_snapshots(_read_snapshot_log(spark, data_dir))


def snapshot_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag returns that are new or changed since the last snapshot, for funds whose latest page can be parsed."""
    return quotes.compare_with_log(
        quotes.get_latest_pages(extract_page_returns(spark, data_dir)),
        _read_snapshot_log(spark, data_dir),
    )


def provider_update_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which the provider updated its returns, to help schedule pulls within the month."""
    return quotes.summarize_update_days(_read_snapshot_log(spark, data_dir))


def computed_vs_quoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each computed 12-month return with the provider's later quote for the same period."""
    return quotes.compare_computed_to_quoted(
        trailing_total_return(spark, data_dir), _read_snapshot_log(spark, data_dir)
    )


def leader_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the leader computed on the first of the month matches the leader from later provider quotes."""
    basket_members = members(read_table(spark, data_dir, "baskets"))
    return ranking.compare_leaders(
        ranking.entries(basket_members, computed_vs_quoted(spark, data_dir))
    )


def quoted_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the provider's quote matches each one-year return published by the issuer."""
    return quotes.compare_quoted_to_published(
        *read_tables(spark, data_dir, "published_returns", "return_snapshots")
    )


def page_leader_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the page leader job end to end, and return the report written for each basket."""
    baskets, pages = read_tables(spark, data_dir, "baskets", "quote_pages")
    return quoted_returns.report_page_leaders(Store.in_scratch(spark), baskets, pages)


def snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a snapshot as of the latest archived page, and return what was logged and reported for each basket.

    The first attempt stops after writing reports but before updating the log. A restart completes it and is retried.
    """
    baskets, pages = read_tables(spark, data_dir, "baskets", "quote_pages")
    store = create_trial_store(spark, data_dir, "return_snapshots")
    pulled_at = _get_pull_time(pages)
    quoted_returns.report_snapshot_changes(store, baskets, pages, pulled_at)
    quoted_returns.take_snapshot(store, baskets, pages, pulled_at)
    quoted_returns.take_snapshot(store, baskets, pages, pulled_at)
    return quoted_returns.summarize_snapshot(store, baskets, pulled_at)


def _read_snapshot_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "return_snapshots")


def _get_pull_time(pages: DataFrame) -> dt.datetime:
    return quotes.get_last_fetch_time(pages) or utc_now()
