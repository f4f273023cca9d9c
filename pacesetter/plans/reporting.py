"""Idempotent monthly report writes and catch-up for missed reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pacesetter.functions.dates import timestamp_ntz_literal
from pacesetter.operators import reports, watermarks
from pacesetter.operators.baskets import build_universe
from pacesetter.operators.returns import compute_trailing_returns
from pacesetter.operators.skew import salted_join
from pacesetter.plans.notices import notice_on_failure, utc_now
from pacesetter.plans.summaries import month_ends
from pacesetter.schemas import REPORT_KEY
from pacesetter.storage.scratch import materialize
from pacesetter.storage.store import Store


def filter_unreported_months(store: Store, months: DataFrame) -> DataFrame:
    """Return rows whose (`basket_id`, `report_month`) key is in neither the reports table nor the report log.

    Every job and stream applies this filter before writing a report to avoid duplicating another's output.
    """
    reported = (
        store.monthly_reports.read()
        .select(REPORT_KEY)
        .union(store.report_log.read().select(REPORT_KEY))
    )
    return months.join(reported.distinct(), REPORT_KEY, "left_anti")


def write_monthly_reports(
    store: Store, baskets: DataFrame, due_months: DataFrame
) -> None:
    """Write the report for each due `basket_id` and `report_month` that has a leader and no report yet."""
    unreported_months = materialize(filter_unreported_months(store, due_months), "due")
    last_month = unreported_months.agg(F.max("report_month")).first()[0]
    if last_month is None:
        return
    returns = compute_trailing_returns(
        month_ends(store), store.dividends.read(), through=lit(last_month)
    )
    candidates = build_universe(baskets).join(unreported_months, "basket_id")
    entries = salted_join(candidates, returns, ["ticker", "report_month"])
    store.monthly_reports.append(
        reports.monthly_reports(entries).filter("leader IS NOT NULL")
    )


def catch_up_reports(
    store: Store, baskets: DataFrame, sent_at: dt.datetime | None = None
) -> None:
    """Write and log every report missed since each basket's last logged report.

    The log is reconciled against the full reports table rather than this run's output, so a report written just
    before an interruption is logged by the next run without being rewritten.
    """
    with notice_on_failure(store, "report catch-up"):
        basket_watermarks = watermarks.basket_watermarks(
            baskets, watermarks.last_dates(month_ends(store))
        )
        write_monthly_reports(
            store,
            baskets,
            watermarks.months_due(basket_watermarks, store.report_log.read()),
        )
        log_written_reports(store, sent_at or utc_now())


def log_written_reports(store: Store, sent_at: dt.datetime) -> None:
    """Append a log entry for each written report that is missing from the report log."""
    logged = store.report_log.read().select(REPORT_KEY).distinct()
    unlogged = (
        store.monthly_reports.read()
        .select(REPORT_KEY)
        .join(logged, REPORT_KEY, "left_anti")
    )
    if not unlogged.isEmpty():
        store.report_log.append(
            unlogged.withColumn("sent_at", timestamp_ntz_literal(sent_at))
        )
