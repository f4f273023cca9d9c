"""Streaming ingestion of the market feed.

Spark's built-in watermark follows the fastest ticker and would drop a lagging ticker's rows. Instead, late data is
filtered by the basket watermarks, and rows are deduplicated against the stored keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from pacesetter import schemas
from pacesetter.operators import watermarks
from pacesetter.operators.baskets import get_tracked_tickers
from pacesetter.operators.skew import is_small
from pacesetter.plans import loading, summaries
from pacesetter.storage.scratch import materialize
from pacesetter.storage.store import Store
from pacesetter.storage.table import StoredTable
from pacesetter.streaming.base import StoreStream


class FeedIngest(StoreStream):
    """Inserts new price bars and dividends for tracked tickers. The feed must arrive in order of fetch time.

    Basket membership is reloaded on every start. A ticker's rows are accepted from the start of the overlap window
    before its baskets' watermarks, as of when it was first tracked. Added tickers are backfilled from all landed
    data, and removed tickers are no longer loaded.
    """

    name = "ingest"
    input_name = "market_feed"

    def __init__(self, store: Store, baskets: DataFrame):
        super().__init__(store)
        self.baskets = baskets
        self.read_starts = StoredTable(self.folder / "read_starts", schemas.READ_STARTS)
        self.tracked = StoredTable(self.folder / "tracked", schemas.READ_STARTS)

    def prepare(self, landed_df: DataFrame) -> None:
        """Sync the tracked tickers with the baskets and backfill any that were added.

        `tracked` is written last, so an interrupted backfill is retried on restart.
        """
        tickers_df = get_tracked_tickers(self.baskets).select("ticker")
        has_started = self.read_starts.version()
        changed_df = (
            tickers_df.union(self.tracked.read().select("ticker"))
            .groupBy("ticker")
            .count()
            .filter("count = 1")
        )
        if has_started and changed_df.isEmpty():
            return
        read_starts_df = watermarks.read_starts(self.baskets, self.last_dates())
        self.read_starts.append(
            read_starts_df.join(self.read_starts.read(), "ticker", "left_anti")
        )
        tracked_df = self.read_starts.read()
        if has_started:
            tracked_df = tracked_df.join(tickers_df, "ticker", "left_semi")
            added_df = materialize(
                tracked_df.join(self.tracked.read(), "ticker", "left_anti"), "added"
            )
            loading.load_feed(
                self.store,
                materialize(loading.filter_recent_feed(landed_df, added_df), "missed"),
            )
        self.tracked.replace(tracked_df)

    def last_dates(self) -> DataFrame:
        """Return the latest stored price date for each ticker."""
        has_summary = self.store.month_ends.version()
        return watermarks.last_dates(
            summaries.month_ends(self.store)
            if has_summary
            else self.store.prices.read()
        )

    def accepted(self, batch_df: DataFrame) -> DataFrame:
        """Drop untracked tickers and late rows, materializing the result so the batch's files are read only once."""
        tracked_df = self.tracked.read()
        # Joining with many tickers would scan the batch twice, the first time to detect hot keys.
        feed_df = batch_df if is_small(tracked_df) else materialize(batch_df, "batch")
        return materialize(watermarks.feed_since(feed_df, tracked_df), "accepted")

    def write(self, batch_df: DataFrame, label: str) -> None:
        loading.load_feed(self.store, self.accepted(batch_df))
