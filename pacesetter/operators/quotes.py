"""Parse the quote provider's one-year returns, track them in the snapshot log, and compare them with other sources."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, struct, when

from pacesetter import schemas
from pacesetter.functions.dates import ntz_to_date, month_start, timestamp_ntz_literal
from pacesetter.functions.numbers import finite_or_null, is_finite
from pacesetter.functions.pages import (
    RETURNS_MARKER,
    extract_ticker,
    parse_quoted_return,
)
from pacesetter.operators.skew import salted_join, with_previous_value
from pacesetter.operators.study import deduplicate_published_returns
from pacesetter.storage.scratch import materialize


def parse_page_returns(pages: DataFrame) -> DataFrame:
    """Parse each page's `ticker` and `return_frac`, or null if unparseable. The HTML is dropped in the scan stage."""
    return pages.select(
        "fetch_id",
        extract_ticker("url").alias("ticker"),
        "fetched_at",
        parse_quoted_return("html").alias("return_frac"),
    )


def summarize_page_health(pages: DataFrame) -> DataFrame:
    """Count fetched pages by date and parse `outcome`, with each outcome's `share` of the daily total."""
    outcome = (
        when(extract_ticker("url").isNull(), "other_address")
        .when(expr("coalesce(html, '') = ''"), "empty")
        .when(~col("html").contains(RETURNS_MARKER), "no_marker")
        .when(parse_quoted_return("html").isNull(), "no_figure")
        .otherwise("readable")
    )
    return (
        pages.select(
            ntz_to_date("fetched_at").alias("fetch_date"), outcome.alias("outcome")
        )
        .groupBy("fetch_date", "outcome")
        .agg(expr("count(*) AS pages"))
        .withColumn(
            "share",
            col("pages") / F.sum("pages").over(Window.partitionBy("fetch_date")),
        )
    )


def get_latest_pages(page_returns: DataFrame) -> DataFrame:
    """Return the latest fetched page per ticker, breaking ties by highest fetch id. Also supports streaming input."""
    return (
        page_returns.filter("ticker IS NOT NULL")
        .groupBy("ticker")
        .agg(expr("max(struct(fetched_at, fetch_id, return_frac)) AS page"))
        .selectExpr("page.fetch_id", "ticker", "page.fetched_at", "page.return_frac")
    )


def get_last_fetch_time(pages: DataFrame) -> dt.datetime | None:
    """Return the latest fetch time, truncated to seconds, or None if there are no pages."""
    last_fetched_at = pages.agg(F.max("fetched_at")).first()[0]
    return last_fetched_at and last_fetched_at.replace(microsecond=0)


def to_log_rows(pulled_returns: DataFrame, pulled_at: dt.datetime) -> DataFrame:
    """Convert non-null pulled returns to snapshot log rows that share one `pulled_at` timestamp."""
    snapshots = pulled_returns.filter("return_frac IS NOT NULL").withColumn(
        "pulled_at", timestamp_ntz_literal(pulled_at)
    )
    return snapshots.selectExpr(*schemas.RETURN_SNAPSHOTS.names)


def get_ticker_history(snapshot_log: DataFrame, pulled_returns: DataFrame) -> DataFrame:
    """Filter the snapshot log to tickers that have a non-null return in `pulled_returns`."""
    pulled_tickers = materialize(
        pulled_returns.filter("return_frac IS NOT NULL").select("ticker"), "pulled"
    )
    return salted_join(snapshot_log, pulled_tickers, ["ticker"], "left_semi")


def get_latest_snapshots(snapshot_log: DataFrame) -> DataFrame:
    """Return the latest snapshot per ticker, breaking ties by highest finite value.

    If the latest pull has no finite value, `return_frac` is null rather than falling back to an earlier one.
    """
    snapshot = struct("pulled_at", finite_or_null("return_frac").alias("return_frac"))
    return (
        snapshot_log.groupBy("ticker")
        .agg(F.max(snapshot).alias("last"))
        .selectExpr("ticker", "last.*")
    )


def compare_with_log(pulled_returns: DataFrame, snapshot_log: DataFrame) -> DataFrame:
    """Compare each pulled return with the latest logged one. `changed` is true on any difference or if none exists."""
    latest = get_latest_snapshots(snapshot_log).selectExpr(
        "ticker", "return_frac AS logged_frac", "pulled_at AS logged_at"
    )
    return (
        pulled_returns.filter("return_frac IS NOT NULL")
        .selectExpr("ticker", "return_frac AS current_frac")
        .join(latest, "ticker", "left")
        .withColumn("changed", expr("NOT current_frac <=> logged_frac"))
    )


def snapshot_changes(
    snapshot_log: DataFrame, known: DataFrame | None = None
) -> DataFrame:
    """Return each ticker's first snapshot and every later change, with the prior value as `previous_frac`.

    Non-finite values are dropped, and duplicates per ticker and timestamp resolve to the highest value.

    Args:
        known: each ticker's latest known change, for incremental runs. Snapshots at or before its time are ignored.
    """
    snapshots = (
        snapshot_log.filter(is_finite("return_frac"))
        .groupBy("ticker", "pulled_at")
        .agg(expr("max(return_frac) AS return_frac"))
    )
    previous_sql = "previous"
    if known is not None:
        last_known = known.selectExpr(
            "ticker", "pulled_at AS known_at", "return_frac AS known_frac"
        )
        snapshots = salted_join(
            snapshots, last_known, ["ticker"], "left", keys_from=snapshot_log
        )
        snapshots = snapshots.filter("known_at IS NULL OR pulled_at > known_at")
        previous_sql = "coalesce(previous, known_frac)"
    return (
        with_previous_value(snapshots, ["ticker"], "pulled_at", "return_frac")
        .selectExpr(*schemas.RETURN_SNAPSHOTS.names, f"{previous_sql} AS previous_frac")
        .filter("NOT return_frac <=> previous_frac")
    )


def summarize_update_days(snapshot_log: DataFrame) -> DataFrame:
    """Count tickers by the date of their first change in each month, with the cumulative share within that month."""
    month_window = Window.partitionBy(month_start("update_date"))
    return (
        snapshot_changes(snapshot_log)
        .filter("previous_frac IS NOT NULL")
        .groupBy("ticker", month_start(ntz_to_date("pulled_at")))
        .agg(F.min(ntz_to_date("pulled_at")).alias("update_date"))
        .groupBy("update_date")
        .agg(expr("count(*) AS tickers"))
        .withColumn(
            "share_updated",
            F.sum("tickers").over(month_window.orderBy("update_date"))
            / F.sum("tickers").over(month_window),
        )
    )


def get_month_end_quotes(snapshot_log: DataFrame) -> DataFrame:
    """Return the last finite value per ticker and calendar month, as `quoted_frac`.

    By month end the provider quotes the year ending with the previous month, so the month maps to `report_month`.
    """
    return (
        snapshot_log.filter(is_finite("return_frac"))
        .groupBy("ticker", month_start(ntz_to_date("pulled_at")).alias("report_month"))
        .agg(expr("max(struct(pulled_at, return_frac)).return_frac AS quoted_frac"))
    )


def compare_computed_to_quoted(
    returns: DataFrame, snapshot_log: DataFrame
) -> DataFrame:
    """Compare computed and quoted returns for the same year, adding the signed difference in percentage points."""
    return (
        returns.filter("return_pct IS NOT NULL")
        .join(get_month_end_quotes(snapshot_log), ["ticker", "report_month"])
        .selectExpr(
            "ticker", "report_month", "return_pct", "quoted_frac * 100 AS quoted_pct"
        )
        .withColumn("gap_pct", expr("return_pct - quoted_pct"))
    )


def compare_quoted_to_published(
    published: DataFrame, snapshot_log: DataFrame
) -> DataFrame:
    """Compare issuer-published and quoted returns for the same year.

    Adds the difference in whole basis points and a `status`.
    """
    gap_bp = "rint(quoted_frac * 10000 - published_pct * 100)"
    return (
        deduplicate_published_returns(published)
        .withColumn("report_month", add_months(month_start("month"), 1))
        .join(get_month_end_quotes(snapshot_log), ["ticker", "report_month"], "left")
        .selectExpr(
            *schemas.PUBLISHED_RETURNS.names,
            "quoted_frac",
            f"try_cast({gap_bp} AS BIGINT) AS gap_bp",
            f"CASE WHEN quoted_frac IS NULL THEN 'unquoted' WHEN {gap_bp} = 0 THEN 'agree' ELSE 'differ' END AS status",
        )
    )
