"""Streaming tests with incremental file arrivals and failures injected within micro-batches."""

import shutil
from contextlib import nullcontext

import pyarrow.parquet as pq
import pytest

from pacesetter.plans import loading
from pacesetter.plans.reporting import catch_up_reports
from pacesetter.streaming.fetch_sessions import FetchSessions
from pacesetter.streaming.ingest import FeedIngest
from pacesetter.streaming.month_close import MonthClose
from pacesetter.streaming.quotes import PageLeaders, SnapshotChanges
from tests.comparing import assert_same_rows, collect_rows
from tests.interruptions import INJECTED_FAILURE_MESSAGE
from tests.samples import (
    NAN,
    baskets,
    day,
    feed,
    pages,
    prices,
    snapshots,
    parse_timestamp,
    treated_as_large,
)


@pytest.fixture
def deliver(tmp_path, interruptions, monkeypatch):
    """Return a function that appends rows to the landing directory and runs a stream on them.

    With `inject_failures`, the stream fails and restarts before each write, and once more after the last.
    """

    def land_and_run(stream, input_df, inject_failures: bool = False) -> None:
        input_df.write.mode("append").parquet(str(tmp_path / "landing"))
        original_write, written_labels = stream.write, []

        def write_then_fail_once(batch_df, label):
            original_write(batch_df, label)
            written_labels.append(label)
            if len(written_labels) == 1:
                raise RuntimeError(INJECTED_FAILURE_MESSAGE)

        def run_stream() -> None:
            stream.start(str(tmp_path / "landing")).awaitTermination()

        if not inject_failures:
            return run_stream()
        with monkeypatch.context() as patch:
            patch.setattr(stream, "write", write_then_fail_once)
            interruptions.restart_until_done(run_stream)
        assert (
            written_labels[0] == written_labels[1]
        ), "the batch should have been run again"

    return land_and_run


def test_ingest_keeps_first_bar_version_and_initial_watermark(store, deliver):
    store.prices.append(prices(("A", "2024-04-26", 10.0)))
    stream = FeedIngest(store, baskets(["A"]))
    deliver(stream, feed(("A", "2024-05-20", 11.0, 0.0, "2024-05-20 17:00")))
    later_rows = [
        ("A", date, 12.0, 0.5, "2024-05-21 17:00")
        for date in ("2024-04-18", "2024-04-19", "2024-05-20")
    ]
    deliver(stream, feed(*later_rows), inject_failures=True)
    assert_same_rows(
        store.prices.read().select("snap_date", "close"),
        [
            (day("2024-04-19"), 12.0),
            (day("2024-04-26"), 10.0),
            (day("2024-05-20"), 11.0),
        ],
    )
    assert_same_rows(
        store.dividends.read(),
        [("A", day("2024-04-19"), 0.5), ("A", day("2024-05-20"), 0.5)],
    )


@pytest.mark.parametrize("kind", [FeedIngest, MonthClose])
def test_basket_changes_take_effect_on_restart(store, deliver, kind):
    def make_bars(date: str):
        return feed(
            *((ticker, date, 1.0, 0.0, date) for ticker in ("KEPT", "OLD", "NEW"))
        )

    deliver(kind(store, baskets(["KEPT", "OLD"])), make_bars("2024-05-01"))
    deliver(
        kind(store, baskets(["KEPT", "NEW"])),
        make_bars("2024-05-02"),
        inject_failures=kind is FeedIngest,
    )
    assert_same_rows(
        store.prices.read().selectExpr("ticker", "day(snap_date)"),
        [("KEPT", 1), ("KEPT", 2), ("OLD", 1), ("NEW", 1), ("NEW", 2)],
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_ingest_reads_each_input_row_once(spark, store, tmp_path, is_large):
    feed(
        *(("A", f"2024-05-{n}", 1.0, 0.1, "2024-06-01") for n in range(10, 20))
    ).write.parquet(f"{tmp_path}/in")
    with treated_as_large(spark) if is_large else nullcontext():
        query = FeedIngest(store, baskets(["A"])).start(f"{tmp_path}/in")
        query.awaitTermination()
    assert (
        sum(progress.numInputRows for progress in query.recentProgress)
        == store.prices.read().count()
        == 10
    )


@pytest.mark.parametrize("first", ["stream", "catch-up"])
def test_stream_and_catch_up_do_not_duplicate_monthly_reports(store, deliver, first):
    store.prices.append(prices(("A", "2023-04-28", 10.0), ("A", "2024-04-26", 11.0)))
    baskets_df = baskets(["A"])
    stream = MonthClose(store, baskets_df)
    if first == "catch-up":
        deliver(stream, feed())
        store.prices.append(prices(("A", "2024-05-02", 12.0)))
        catch_up_reports(store, baskets_df)
    deliver(stream, feed(("A", "2024-05-02", 12.0, 0.0, "2024-05-02")))
    catch_up_reports(store, baskets_df)
    for table in (store.monthly_reports, store.report_log, store.month_closings):
        assert collect_rows(table.read().select("basket_id", "report_month")) == [
            (1, day("2024-05-01"))
        ]


def test_first_batch_attempt_scans_each_history_table_once(store, deliver, monkeypatch):
    store.prices.append(prices(("A", "2024-04-26", 10.0)))
    scanned, scan = [], loading.rows_near
    monkeypatch.setattr(
        loading,
        "rows_near",
        lambda table, *args: scanned.append(table) or scan(table, *args),
    )
    bars_df = feed(
        ("A", "2024-04-26", 9.0, 0.0, "2024-04-29"),
        ("A", "2024-04-29", 11.0, 0.1, "2024-04-29"),
    )
    deliver(MonthClose(store, baskets(["A"])), bars_df)
    assert sorted(table.folder.name for table in scanned) == ["dividends", "prices"]
    assert_same_rows(store.prices.read().select("close"), [(10.0,), (11.0,)])


def test_removing_lagging_fund_closes_pending_months(store, deliver):
    store.prices.append(
        prices(
            *(
                (ticker, date, 10.0)
                for ticker in "AB"
                for date in ("2023-04-28", "2024-04-26")
            )
        )
    )
    deliver(
        MonthClose(store, baskets(["A", "B"])),
        feed(("A", "2024-06-03", 11.0, 0.0, "2024-06-03")),
    )
    deliver(MonthClose(store, baskets(["A"])), feed())
    assert_same_rows(
        store.monthly_reports.read().selectExpr("month(report_month)", "leader"),
        [(5, "A"), (6, "A")],
    )


def test_month_closes_once_on_point_in_time_data_when_last_fund_arrives(store, deliver):
    store.prices.append(
        prices(
            *(
                (ticker, date, 10.0)
                for ticker in "AB"
                for date in ("2023-04-28", "2024-04-26")
            )
        )
    )
    stream = MonthClose(store, baskets(["A", "B"]))
    deliver(
        stream,
        feed(
            ("A", "2024-04-30", 11.0, 0.0, "2024-06-03"),
            ("A", "2024-06-03", 11.0, 0.0, "2024-06-03"),
        ),
    )
    assert collect_rows(store.month_closings.read()) == []
    deliver(stream, feed(("A", "2024-06-03", 12.0, 0.0, "2024-06-03 12:00")))
    assert store.superseded()
    for superseded_path in store.superseded():
        shutil.rmtree(superseded_path.removeprefix("file:"))

    late_winning_bar = ("B", "2024-04-30", 99.0, 1.0, "2024-06-05")
    deliver(
        stream,
        feed(("B", "2024-06-04", 10.0, 0.0, "2024-06-04"), late_winning_bar),
        inject_failures=True,
    )
    assert_same_rows(
        store.month_closings.read()
        .join(
            store.monthly_reports.read(),
            ["basket_id", "report_month", "leader", "return_pct"],
        )
        .select("report_month", "fired_at", "leader", "return_pct", "subject"),
        [
            (
                day(f"2024-0{month}-01"),
                parse_timestamp("2024-06-04"),
                "A",
                10.0,
                "A has the highest returns",
            )
            for month in (5, 6)
        ],
    )
    assert (store.prices.read().count(), store.dividends.read().count()) == (8, 1)


def test_sessions_use_inclusive_gap_and_merge_fetches_arriving_weeks_late(
    store, deliver
):
    def make_fetch(ticker: str, fetched_at: str) -> tuple:
        return ticker, "2024-03-08", 1.0, 0.0, fetched_at

    start = "2024-03-09 00:00"
    at_gap = "2024-03-10 12:00"
    past_gap = "2024-03-10 12:00:00.000001"
    stream = FetchSessions(store)
    deliver(
        stream,
        feed(make_fetch("A", start), make_fetch("A", start), make_fetch("B", start)),
    )
    deliver(
        stream,
        feed(
            make_fetch("A", at_gap),
            make_fetch("B", past_gap),
            make_fetch("C", "2024-04-01"),
        ),
        inject_failures=True,
    )
    assert_same_rows(
        store.fetch_sessions.read().select("ticker", "last_fetch", "feed_rows"),
        [
            ("A", parse_timestamp(at_gap), 3),
            ("B", parse_timestamp(start), 1),
            ("B", parse_timestamp(past_gap), 1),
            ("C", parse_timestamp("2024-04-01"), 1),
        ],
    )
    deliver(stream, feed(make_fetch("B", "2024-03-10 00:00")))
    merged_df = store.fetch_sessions.read().filter("ticker = 'B'")
    assert collect_rows(merged_df) == [
        ("B", parse_timestamp(start), parse_timestamp(past_gap), 3, day("2024-03-08"))
    ]


def test_snapshot_changes_keep_state_across_restarts_and_ignore_stale_rows(
    store, deliver
):
    stream = SnapshotChanges(store)
    initial_rows = [("A", "2024-01-01", 0.1), ("A", "2024-01-02", 0.2)]
    deliver(stream, snapshots(*initial_rows))
    later_rows = [
        ("A", "2024-01-03", 0.2),
        ("A", "2024-01-04", NAN),
        ("A", "2024-01-05", 0.1),
    ]
    deliver(stream, snapshots(*initial_rows, *later_rows), inject_failures=True)
    assert_same_rows(
        store.snapshot_changes.read().selectExpr(
            "day(pulled_at)", "return_frac", "previous_frac"
        ),
        [(1, 0.1, None), (2, 0.2, 0.1), (5, 0.1, 0.2)],
    )


def test_leaders_update_only_on_newer_parsable_page(store, deliver):
    stream = PageLeaders(store, baskets(["A", "B", "C"]))
    deliver(
        stream,
        pages(
            ("A", "2024-04-10", "0.3"),
            ("B", "2024-04-10", "0.2"),
            ("C", "2024-04-10", "0.1"),
        ),
    )
    assert collect_rows(store.page_leaders.read()) == [
        (1, "A", 0.3, parse_timestamp("2024-04-10"), 3)
    ]
    deliver(
        stream,
        pages(
            ("A", "2024-04-11", "0"),
            ("B", "2024-04-11", "null"),
            ("C", "2024-04-09", "9"),
        ),
        inject_failures=True,
    )
    assert collect_rows(store.page_leaders.read()) == [
        (1, "B", 0.2, parse_timestamp("2024-04-10"), 3)
    ]
