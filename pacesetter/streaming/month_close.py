"""Trigger each basket's monthly report from the feed as soon as its slowest fund has data for the new month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from pacesetter import schemas
from pacesetter.functions.dates import month_range, timestamp_ntz_literal
from pacesetter.operators import reports, series, watermarks
from pacesetter.operators.baskets import build_universe
from pacesetter.operators.returns import compute_point_in_time_returns
from pacesetter.operators.skew import salted_join
from pacesetter.operators.unions import union_all
from pacesetter.plans import loading, reporting, summaries
from pacesetter.plans.notices import utc_now
from pacesetter.schemas import DAY_KEY, REPORT_KEY
from pacesetter.storage.scratch import materialize
from pacesetter.storage.store import Store
from pacesetter.storage.table import StoredTable, empty_dataframe
from pacesetter.streaming.ingest import FeedIngest

# Number of writes that `month_ends` may lag behind `prices` before the stream refreshes it.
SUMMARY_LAG = 32


class MonthClose(FeedIngest):
    """Loads the feed like `FeedIngest`, and records in `month_closings` when each basket's month closed.

    Each report is written to the same `monthly_reports` and `report_log` tables that the batch jobs use, unless it
    has no leader or already exists. Months close based on the rows this stream has read, regardless of which job
    stored them. A report uses all stored data except rows in its own micro-batch fetched after its trigger time.

    A basket waits for the tickers that already had history when they were first tracked. Months that close because a
    lagging ticker was removed are reported on the next start.
    """

    name = "month-close"

    def __init__(self, store: Store, baskets: DataFrame):
        super().__init__(store, baskets)
        self.reached = StoredTable(self.folder / "reached", schemas.LAST_DATES)
        self.openings = StoredTable(self.folder / "openings", schemas.BASKET_WATERMARKS)

    def prepare(self, landed_df: DataFrame) -> None:
        summaries.month_ends(self.store, SUMMARY_LAG)
        super().prepare(landed_df)
        new_tickers_df = (
            self.tracked.read()
            .select("ticker")
            .join(self.reached.read(), "ticker", "left_anti")
        )
        if not new_tickers_df.isEmpty():
            self.reached.append(
                new_tickers_df.join(self.last_dates(), "ticker", "left")
            )

        watermarks_df = watermarks.basket_watermarks(self.baskets, self.reached.read())
        closed_months_df = watermarks_df.join(
            self.openings.read().withColumnRenamed("watermark", "opening"), "basket_id"
        ).select(
            "basket_id",
            explode(month_range("opening", "watermark")).alias("report_month"),
            timestamp_ntz_literal(utc_now()).alias("fired_at"),
        )
        if self.openings.version():
            spark = self.store.spark
            self._close(
                closed_months_df,
                empty_dataframe(spark, schemas.STAGED_PRICES),
                empty_dataframe(spark, schemas.STAGED_DIVIDENDS),
            )
        self.openings.replace(watermarks_df)

    def write(self, batch_df: DataFrame, label: str) -> None:
        """Load a micro-batch and report the months that it closes.

        `reached` is updated last, so a failure after the load does not skip a month.
        """
        accepted_df = self.accepted(batch_df)
        progress_df = self.reached.read()
        inserted_dfs = self._load(accepted_df, label)
        self._close(
            watermarks.closed_months(self.baskets, progress_df, accepted_df),
            inserted_dfs["prices"],
            inserted_dfs["dividends"],
        )
        last_dates_df = watermarks.last_dates(accepted_df).join(
            progress_df.withColumnRenamed("last_date", "former"), "ticker"
        )
        self.reached.replace_keys(
            last_dates_df.filter("last_date > last_day(former)").drop("former"), label
        )

    def _load(self, accepted_df: DataFrame, label: str) -> dict[str, DataFrame]:
        """Insert a micro-batch's new rows and return them with their fetch times, keyed by table name."""
        day_counts = loading.count_rows_by_day(accepted_df)

        def insert_new_rows(target: loading.LoadTarget) -> DataFrame:
            state_table = StoredTable(
                self.folder / f"arrived_{target.table.folder.name}",
                target.staging.schema,
            )
            is_retry = state_table.written(label) is not None
            missing_df = new_df = state_table.replace(
                loading.find_new_rows(target, target.offers(accepted_df), day_counts),
                label,
            )
            if target.table.written(label) is None:
                if is_retry:
                    # Another load may have inserted some of these rows since the first attempt at this batch.
                    existing_keys_df = (
                        loading.rows_near(target.table, new_df, day_counts)
                        .select(DAY_KEY)
                        .distinct()
                    )
                    missing_df = new_df.join(existing_keys_df, DAY_KEY, "left_anti")
                target.table.append(
                    missing_df.drop("fetched_at"), label, loading.months_of(day_counts)
                )
            return new_df

        return loading.for_each_target(self.store, insert_new_rows)

    def _close(
        self, months_df: DataFrame, prices_df: DataFrame, dividends_df: DataFrame
    ) -> None:
        """Report and record the given basket months that are not yet closed, reading only those baskets' funds."""
        store = self.store
        due_df = materialize(
            months_df.join(store.month_closings.read(), REPORT_KEY, "left_anti"), "due"
        )
        if due_df.isEmpty():
            return
        universe_df = materialize(
            build_universe(self.baskets).join(due_df, "basket_id"), "contenders"
        )

        def build_history(value_col: str, *dfs: DataFrame) -> DataFrame:
            # The batch's rows are already stored, so deduplicating gives each stored copy the batch row's fetch time.
            valid_df = series.filter_valid_rows(union_all(dfs), value_col).select(
                *DAY_KEY, value_col, "fetched_at"
            )
            matched_df = salted_join(
                valid_df,
                universe_df.select("ticker").distinct(),
                ["ticker"],
                "left_semi",
            )
            return matched_df.groupBy(DAY_KEY).agg(
                F.min(value_col).alias(value_col),
                F.max("fetched_at").alias("fetched_at"),
            )

        stored_prices_df = store.prices.read(store.prices.months_of(prices_df))
        closes_df = build_history(
            "close",
            summaries.month_ends(store, SUMMARY_LAG),
            stored_prices_df,
            prices_df,
        )
        returns_df = compute_point_in_time_returns(
            universe_df,
            closes_df,
            build_history("amount", store.dividends.read(), dividends_df),
            "fired_at",
        )
        reports_df = materialize(
            reports.monthly_reports(returns_df, [*REPORT_KEY, "fired_at"]), "reports"
        )
        unreported_df = reporting.filter_unreported_months(
            store, reports_df.filter("leader IS NOT NULL")
        )
        store.monthly_reports.append(unreported_df.drop("fired_at"))
        reporting.log_written_reports(store, utc_now())
        store.month_closings.append(reports_df.select(*schemas.MONTH_CLOSINGS.names))
