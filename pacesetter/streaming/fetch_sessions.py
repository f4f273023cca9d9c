"""Sessionize each ticker's daily fetches for monitoring. Gaps between sessions indicate missed runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr

from pacesetter.functions.dates import ntz_to_date, epoch_seconds
from pacesetter.storage.scratch import materialize
from pacesetter.streaming.base import StoreStream

# Maximum gap between consecutive fetches in a session. Must be at least one day.
SESSION_GAP_SECONDS = 36 * 3600


class FetchSessions(StoreStream):
    """Maintains `fetch_sessions` from a feed that may arrive out of order. A ticker's latest session may still be open.

    Spark's session windows drop fetches that arrive behind the watermark. Storing the sessions in a table lets a
    fetch extend or merge them however late it is. Each micro-batch rewrites only the sessions of its own tickers.
    """

    name = "fetch-sessions"
    input_name = "market_feed"

    def write(self, batch_df: DataFrame, label: str) -> None:
        fetches_df = batch_df.selectExpr(
            "ticker",
            "fetched_at first_fetch",
            "fetched_at last_fetch",
            "1L feed_rows",
            "snap_date newest_bar",
        )
        # Same-day fetches share a session, so pre-aggregate by day before the window sends a hot ticker to one task.
        daily_df = materialize(
            _aggregate_sessions(
                fetches_df.withColumn("session", ntz_to_date("first_fetch"))
            ),
            "fetch-days",
        )
        table = self.store.fetch_sessions
        table.replace_keys(
            _merge_into_sessions(table.read_keys(daily_df).unionByName(daily_df)), label
        )


def _merge_into_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each ticker's intervals that overlap or are at most `SESSION_GAP_SECONDS` apart."""
    window = Window.partitionBy("ticker").orderBy("first_fetch")
    prev_end = F.max(epoch_seconds("last_fetch")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = intervals_df.withColumn(
        "after_break", epoch_seconds("first_fetch") - prev_end > SESSION_GAP_SECONDS
    )
    return _aggregate_sessions(
        flagged_df.withColumn("session", count_if("after_break").over(window))
    )


def _aggregate_sessions(intervals_df: DataFrame) -> DataFrame:
    sessions_df = intervals_df.groupBy("ticker", "session").agg(
        expr("min(first_fetch) AS first_fetch"),
        expr("max(last_fetch) AS last_fetch"),
        expr("sum(feed_rows) AS feed_rows"),
        expr("max(newest_bar) AS newest_bar"),
    )
    return sessions_df.drop("session")
