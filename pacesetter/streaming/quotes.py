"""Streaming jobs for the returns quoted by the data provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pacesetter.operators import quotes, ranking
from pacesetter.operators.baskets import members
from pacesetter.operators.skew import salted_join
from pacesetter.plans.summaries import last_changes
from pacesetter.storage.store import Store
from pacesetter.streaming.base import StoreStream


class SnapshotChanges(StoreStream):
    """Appends an event to `snapshot_changes` whenever a fund's quoted return changes. Snapshots must arrive in order.

    A ticker's previous value comes from its latest event, so the stream's state is always consistent with its output.
    """

    name = "snapshot-changes"
    input_name = "return_snapshots"

    def write(self, batch_df: DataFrame, label: str) -> None:
        self.store.snapshot_changes.append(
            quotes.snapshot_changes(batch_df, known=last_changes(self.store))
        )


class PageLeaders(StoreStream):
    """Maintains `current_quotes` and `page_leaders` from quote pages that may arrive late or fail to parse.

    The state holds each ticker's latest parseable page, without its HTML. Each micro-batch re-ranks only the baskets
    that contain its tickers.
    """

    name = "page-leaders"
    input_name = "quote_pages"
    output_mode = "update"

    def __init__(self, store: Store, baskets: DataFrame):
        super().__init__(store)
        self.baskets = baskets

    def transform(self, df: DataFrame) -> DataFrame:
        return quotes.get_latest_pages(
            quotes.parse_page_returns(df).filter("return_frac IS NOT NULL")
        )

    def write(self, batch_df: DataFrame, label: str) -> None:
        updated_quotes_df = self.store.current_quotes.replace_keys(batch_df)
        affected_df = salted_join(
            members(self.baskets), updated_quotes_df, ["ticker"], "left_semi"
        )
        members_df = members(self.baskets.join(affected_df, "basket_id", "left_semi"))
        leaders_df = (
            ranking.entries(members_df, self.store.current_quotes.read(), "return_frac")
            .groupBy("basket_id")
            .agg(
                ranking.leading("return_frac", "fetched_at").alias("best"),
                expr("count(*) AS quoted_tickers"),
            )
        )
        self.store.page_leaders.replace_keys(
            leaders_df.select("basket_id", "best.*", "quoted_tickers")
        )
