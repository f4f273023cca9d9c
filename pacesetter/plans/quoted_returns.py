"""Reports on provider-quoted returns, for baskets that have no price history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pacesetter import schemas
from pacesetter.functions.dates import timestamp_ntz_literal
from pacesetter.functions.pages import build_page_url
from pacesetter.operators import quotes, ranking, reports
from pacesetter.operators.baskets import members, get_tracked_tickers, build_universe
from pacesetter.operators.skew import salted_join
from pacesetter.plans.notices import notice_on_failure
from pacesetter.plans.summaries import last_logged
from pacesetter.session import run_concurrently
from pacesetter.storage.scratch import materialize
from pacesetter.storage.store import Store


def current_pages(baskets_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return each tracked ticker's latest page. If it can't be parsed, its return is null; older pages aren't used."""
    return quotes.get_latest_pages(quotes.parse_page_returns(pages_df)).join(
        get_tracked_tickers(baskets_df), "ticker", "left_semi"
    )


def report_page_leaders(
    store: Store, baskets_df: DataFrame, pages_df: DataFrame
) -> DataFrame:
    """Write and return a report for every basket with a quoted return. Unreadable pages are recorded and skipped."""
    with notice_on_failure(store, "page leader"):
        latest_pages_df = materialize(current_pages(baskets_df, pages_df), "pages")
        unreadable_df = latest_pages_df.filter("return_frac IS NULL").withColumn(
            "url", build_page_url("ticker")
        )
        reports_df, _ = run_concurrently(
            store.spark,
            lambda: store.page_reports.replace(
                _build_quote_reports(baskets_df, latest_pages_df)
            ),
            lambda: store.unreadable_pages.replace(
                unreadable_df.select(*schemas.UNREADABLE_PAGES.names)
            ),
        )
        return reports_df


def take_snapshot(
    store: Store, baskets_df: DataFrame, pages_df: DataFrame, pulled_at: dt.datetime
) -> None:
    """Snapshot the quoted returns, report on baskets with a changed return, and append the snapshot to the log.

    Once the snapshot is logged, its changes can no longer be detected. The comparison is therefore persisted first,
    and both the reports and the log rows are derived from it. All three are written once per `pulled_at`.
    """
    label = _pull_label(pulled_at)
    with notice_on_failure(store, "snapshot"):
        if store.return_snapshots.written(label) is None:
            snapshot_df = report_snapshot_changes(
                store, baskets_df, pages_df, pulled_at
            )
            store.return_snapshots.append(
                quotes.to_log_rows(snapshot_df, pulled_at), label
            )


def report_snapshot_changes(
    store: Store, baskets_df: DataFrame, pages_df: DataFrame, pulled_at: dt.datetime
) -> DataFrame:
    """Compare a snapshot with the log, write change reports and return the snapshot. First step of `take_snapshot`."""
    label = _pull_label(pulled_at)
    if (comparison_df := store.pull_comparisons.written(label)) is None:
        comparison_df = quotes.compare_with_log(
            current_pages(baskets_df, pages_df), last_logged(store)
        )
        comparison_df = store.pull_comparisons.append(comparison_df, label)
    snapshot_df = comparison_df.withColumnRenamed("current_frac", "return_frac")
    changed_members_df = salted_join(
        members(baskets_df), snapshot_df.filter("changed"), ["ticker"], "left_semi"
    )
    change_reports_df = _build_quote_reports(baskets_df, snapshot_df).join(
        changed_members_df, "basket_id", "left_semi"
    )
    store.change_reports.append(
        change_reports_df.withColumn("pulled_at", timestamp_ntz_literal(pulled_at)),
        label,
    )
    return snapshot_df


def summarize_snapshot(
    store: Store, baskets_df: DataFrame, pulled_at: dt.datetime
) -> DataFrame:
    """Summarize a completed snapshot per basket: changed ticker count, log row count and report, if any."""
    label = _pull_label(pulled_at)
    if store.return_snapshots.written(label) is None:
        raise LookupError(f"no pull was logged at {pulled_at}")
    log_counts_df = (
        store.return_snapshots.read()
        .groupBy("ticker")
        .agg(expr("count(*) AS log_rows"))
    )
    comparison_df = store.pull_comparisons.written(label).join(log_counts_df, "ticker")
    return (
        salted_join(members(baskets_df), comparison_df, ["ticker"])
        .groupBy("basket_id")
        .agg(
            expr("count_if(changed) AS changed_tickers"),
            expr("sum(log_rows) AS log_rows"),
        )
        .join(store.change_reports.written(label), "basket_id", "left")
        .withColumn("pulled_at", timestamp_ntz_literal(pulled_at))
        .select(
            "basket_id", "pulled_at", "changed_tickers", "log_rows", "leader", "subject"
        )
    )


def _build_quote_reports(baskets_df: DataFrame, returns_df: DataFrame) -> DataFrame:
    return reports.build_quote_reports(
        ranking.entries(build_universe(baskets_df), returns_df, "return_frac")
    )


def _pull_label(pulled_at: dt.datetime) -> str:
    return f"pull-{pulled_at:%Y%m%dT%H%M%S%f}"
