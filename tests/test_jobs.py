"""End-to-end job tests on small stores. Most inject a failure before each write and restart the job."""

import itertools
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from pacesetter import schemas
from pacesetter.plans import (
    daily_refresh,
    loading,
    quoted_returns,
    repairs,
    reporting,
    setup,
)
from pacesetter.plans.notices import read_notices
from pacesetter.storage.folder import Folder
from pacesetter.storage.table import SchemaMismatch
from tests.comparing import assert_same_rows, collect_rows
from tests.interruptions import INJECTED_FAILURE_MESSAGE
from tests.samples import (
    NAN,
    baskets,
    day,
    dividends,
    feed,
    make_df,
    pages,
    prices,
    snapshots,
    parse_timestamp,
)

STORED_PRICES = [
    ("A.XQ", "2023-01-31", 10.0),
    ("A.XQ", "2024-04-26", 11.0),
    ("B.XQ", "2023-01-31", 10.0),
    ("B.XQ", "2024-04-26", 12.0),
]


def collect_closes(table) -> list[tuple]:
    return collect_rows(table.read().selectExpr("ticker", "string(snap_date)", "close"))


def make_staged_prices(*rows):
    return prices(*rows).withColumn("fetched_at", lit(None).cast("timestamp_ntz"))


@pytest.fixture
def stocked(store):
    store.prices.append(prices(*STORED_PRICES))
    return store


@pytest.fixture
def downloads(spark, tmp_path):
    files = {
        "NEW.XQ.csv": "Date\n2023-03-31,1,1,1,10.125,1,5\n2024-03-28,1,1,1,20,1,5\n2024-03-28,1,1,1,21,1,5\nbad",
        "NEW.XQ.DIV.csv": "Date\n2023-06-01,0.125",
        "A.XQ.csv": "Date\n2024-04-26,1,1,1,99,1,5\n2024-04-25,1,1,1,98,1,5",
    }
    (tmp_path / "history").mkdir()
    for name, content in files.items():
        (tmp_path / "history" / name).write_text(content)
    return Folder(spark, str(tmp_path))


def test_append_batches_writes_nothing_on_schema_mismatch(store):
    setup.initialize_store(store)
    with pytest.raises(SchemaMismatch):
        setup.append_batches(
            store,
            {"prices": prices(*STORED_PRICES), "dividends": dividends().drop("amount")},
        )
    assert collect_rows(setup.summarize_history_tables(store)) == []


def test_merge_inserts_lowest_staged_close_once_and_never_updates(stocked):
    staged_rows = [("A.XQ", "2024-04-26", 1.0), ("A.XQ", None, 2.0)]
    staged_rows += [("A.XQ", "2024-04-29", close) for close in (None, NAN, 13.0, 12.0)]
    stocked.load_prices.append(make_staged_prices(*staged_rows))
    target = loading.targets(stocked)["prices"]
    assert [loading.merge_staged(target).count() for _ in range(2)] == [1, 0]
    assert stocked.prices.folder.glob("0*") == ["000001.append", "000002.append"]
    assert_same_rows(
        collect_closes(stocked.prices), [*STORED_PRICES, ("A.XQ", "2024-04-29", 12.0)]
    )
    assert collect_closes(stocked.undated_prices) == [("A.XQ", None, 2.0)]


def test_merge_filters_by_batch_date_and_skips_ticker_filter_above_broadcast_limit(
    stocked, monkeypatch
):
    monkeypatch.setattr(loading, "MAX_BROADCAST_ROWS", 2)
    stocked.prices.append(
        prices(
            ("A.XQ", "2023-06-30", 1.0),
            ("A.XQ", "2023-01-30", 1.0),
            ("B.XQ", "2024-04-25", 1.0),
        )
    )
    batch_df = prices(
        *(("A.XQ", date, 1.0) for date in ("2023-01-31", "2024-04-26", "2024-04-26"))
    )
    candidates_df = loading.rows_near(
        stocked.prices, batch_df, loading.count_rows_by_day(batch_df)
    )
    assert_same_rows(
        candidates_df, prices(STORED_PRICES[0], STORED_PRICES[1], STORED_PRICES[3])
    )


def test_refresh_rereads_old_feed_files_only_when_a_ticker_needs_them(
    stocked, tmp_path
):
    landing_dir = tmp_path / "the landing"
    first_day_df = feed(
        *(
            (ticker, "2024-04-29", 13.0, 0.0, "2024-04-29")
            for ticker in ("A.XQ", "B.XQ")
        )
    )
    first_day_df.coalesce(1).write.parquet(str(landing_dir / "day=1"))
    daily_refresh.refresh(
        stocked, baskets(["A.XQ"], ["NEVER STORED"]), str(landing_dir), "first"
    )

    feed(("A.XQ", "2024-04-30", 14.0, 0.0, "2024-04-30")).write.parquet(
        str(landing_dir / "day=2")
    )
    # Temporarily corrupt the old file, preserving its size and modification time.
    (old_file,) = landing_dir.glob("day=1/*.parquet")
    content = old_file.read_bytes()
    timestamps = (old_file.stat().st_atime_ns, old_file.stat().st_mtime_ns)
    for run_id, tickers, payload in ("second", ["A.XQ"], bytes(len(content))), (
        "third",
        ["A.XQ", "B.XQ"],
        content,
    ):
        old_file.write_bytes(payload)
        os.utime(old_file, ns=timestamps)
        daily_refresh.refresh(
            stocked, baskets(tickers, ["NEVER STORED"]), str(landing_dir), run_id
        )
    new_rows = [
        ("A.XQ", "2024-04-29", 13.0),
        ("A.XQ", "2024-04-30", 14.0),
        ("B.XQ", "2024-04-29", 13.0),
    ]
    assert_same_rows(collect_closes(stocked.prices), STORED_PRICES + new_rows)


@pytest.mark.parametrize("retry", ["under the same id", "as a new run"])
def test_daily_refresh_recovers_from_failure_before_any_write(
    stocked, interruptions, retry
):
    stocked.load_prices.append(
        make_staged_prices(
            ("A.XQ", "2024-04-29", 1.0),
            ("A.XQ", "1970-01-01", 2.0),
            ("A.XQ", None, 3.0),
        )
    )
    baskets_df = baskets(["A.XQ"], ["A.XQ", "B.XQ"])
    feed_df = feed(
        ("A.XQ", "2024-04-18", 5.0, 0.0, "2024-05-01 17:00"),
        ("A.XQ", "2024-04-30", 18.004, 1.0, "2024-05-01 17:00"),
        ("A.XQ", "2024-04-30", 17.0, 1.0, "2024-05-02 17:00"),
        ("A.XQ", "2024-05-01", 19.0, 0.0, "2024-05-01 17:00"),
        ("UNTRACKED", "2024-05-01", 7.0, 0.0, "2024-05-01 17:00"),
    )
    run_ids = (
        itertools.repeat("run")
        if retry == "under the same id"
        else map(str, itertools.count())
    )

    outcome_df = interruptions.restart_until_done(
        lambda: daily_refresh.refresh(stocked, baskets_df, feed_df, next(run_ids))
    )
    rerun_df = daily_refresh.refresh(stocked, baskets_df, feed_df, "later")

    assert {"prices", "dividends", "monthly_reports", "refresh_outcomes"} <= set(
        interruptions.stopped_before
    )
    assert_same_rows(
        outcome_df.select("basket_id", "report_month", "leader", "return_pct"),
        [(1, day("2024-05-01"), "A.XQ", 100.0), (2, None, None, None)],
    )
    assert rerun_df.filter("report_month IS NOT NULL").isEmpty()
    new_rows = [
        ("A.XQ", "1970-01-01", 2.0),
        ("A.XQ", "2024-04-30", 18.0),
        ("A.XQ", "2024-05-01", 19.0),
    ]
    assert_same_rows(collect_closes(stocked.prices), STORED_PRICES + new_rows)
    assert collect_rows(stocked.dividends.read()) == [("A.XQ", day("2024-04-30"), 1.0)]
    assert collect_rows(
        stocked.monthly_reports.read().select("basket_id", "subject")
    ) == [(1, "A has the highest returns")]
    assert collect_closes(stocked.undated_prices) == [("A.XQ", None, 3.0)]
    assert set(collect_rows(read_notices(stocked).select("job", "cause"))) == {
        ("daily refresh", f"RuntimeError: {INJECTED_FAILURE_MESSAGE}")
    }


def test_refresh_with_empty_feed_is_noop(stocked):
    outcome_df = daily_refresh.refresh(stocked, baskets(["A.XQ"]), feed(), "run")
    assert collect_rows(outcome_df) == [
        (1, day("2024-04-26"), day("2024-04-26"), None, None, None, None)
    ]
    assert [
        table.version()
        for table in (stocked.prices, stocked.dividends, stocked.monthly_reports)
    ] == [1, 0, 0]


def test_catch_up_writes_and_logs_each_missed_month_once(stocked, interruptions):
    logged_keys = [(1, day("2024-01-01")), (9, day("2023-01-01"))]
    stocked.report_log.append(
        make_df(schemas.REPORT_LOG, [(*key, "2024-01-02") for key in logged_keys])
    )
    baskets_df = baskets(["A.XQ", "B.XQ"], ["B.XQ"])
    interruptions.restart_until_done(
        lambda: reporting.catch_up_reports(stocked, baskets_df)
    )

    missed_keys = [
        (1, day("2024-02-01")),
        (1, day("2024-03-01")),
        (1, day("2024-04-01")),
        (2, day("2024-04-01")),
    ]
    assert interruptions.stopped_before == [
        "month_ends",
        "monthly_reports",
        "report_log",
    ]
    assert_same_rows(
        stocked.monthly_reports.read().select(schemas.REPORT_KEY), missed_keys
    )
    assert_same_rows(
        stocked.report_log.read().select(schemas.REPORT_KEY), logged_keys + missed_keys
    )
    reporting.catch_up_reports(stocked, baskets_df)
    assert (stocked.monthly_reports.version(), stocked.report_log.version()) == (1, 2)


def test_unparseable_page_is_quarantined_and_valid_pages_are_reported(store):
    pages_df = pages(
        ("A.XQ", "2024-04-09", "0.9"),
        ("A.XQ", "2024-04-10", '"N/A"'),
        ("B.XQ", "2024-04-09", "-5E-4"),
        ("C.XQ", "2024-04-09", "0.1213"),
    )
    report = quoted_returns.report_page_leaders(
        store, baskets(["A.XQ", "B.XQ", "C.XQ"]), pages_df
    ).first()
    assert (report.leader, report.return_frac, report.ranking) == (
        "C.XQ",
        0.1213,
        "C.XQ,B.XQ",
    )
    assert report.body.startswith("<h3>Today's leader is C at 0.1213.</h3>")
    assert (
        "<td>0.1213</td><td>-0.0005</td>" in report.body
        and "<td>Fund C</td><td>Fund B</td>" in report.body
    )
    assert collect_rows(store.unreadable_pages.read().select("fetch_id", "ticker")) == [
        (1, "A.XQ")
    ]


def test_snapshot_is_always_stored_but_reports_only_changed_baskets(
    store, interruptions
):
    store.return_snapshots.append(
        snapshots(
            *((ticker, "2024-04-08", 0.1) for ticker in ("SAME", "MOVED", "DROPPED"))
        )
    )
    baskets_df = baskets(["SAME"], ["SAME", "MOVED"], ["SAME", "NEW"])
    pages_df = pages(
        ("SAME", "2024-04-09", "0.1"),
        ("MOVED", "2024-04-09", "0.2"),
        ("NEW", "2024-04-09", "0.05"),
    )

    interruptions.restart_until_done(
        lambda: quoted_returns.take_snapshot(
            store, baskets_df, pages_df, parse_timestamp("2024-04-09")
        )
    )
    quoted_returns.take_snapshot(
        store, baskets_df, pages_df, parse_timestamp("2024-04-09")
    )
    quoted_returns.take_snapshot(
        store, baskets_df, pages_df, parse_timestamp("2024-04-10")
    )

    assert_same_rows(
        store.change_reports.read().select("basket_id", "leader", "pulled_at"),
        [
            (2, "MOVED", parse_timestamp("2024-04-09")),
            (3, "SAME", parse_timestamp("2024-04-09")),
        ],
    )
    daily_counts_df = store.return_snapshots.read().groupBy(F.day("pulled_at")).count()
    assert_same_rows(daily_counts_df, [(8, 3), (9, 3), (10, 3)])


def test_compaction_deduplicates_and_quarantines_invalid_rows_once(
    stocked, interruptions
):
    invalid_rows = [
        ("A.XQ", None, 1.0),
        ("A.XQ", "2024-04-26", NAN),
        ("C.XQ", "2024-04-26", None),
    ]
    stocked.prices.append(
        prices(("A.XQ", "2024-04-26", 11.5), *STORED_PRICES, *invalid_rows)
    )
    compacted_df = interruptions.restart_until_done(
        lambda: repairs.compact_prices(stocked)
    )
    assert_same_rows(compacted_df.select("source_rows"), [(2,), (2,), (2,), (4,)])
    repairs.compact_prices(stocked)
    assert_same_rows(collect_closes(stocked.prices), STORED_PRICES)
    assert_same_rows(collect_closes(stocked.unusable_prices), invalid_rows)


def test_correction_replaces_all_rows_for_key_and_rewrites_only_its_partition(
    stocked, interruptions
):
    stocked.prices.append(
        prices(("A.XQ", "2024-04-26", 11.5), ("B.XQ", "2024-04-26", 12.0))
    )
    feed_df = feed(
        ("A.XQ", "2024-04-26", 9.0, 0.0, "2024-04-26 12:00"),
        ("A.XQ", "2024-04-26", 11.499, 0.0, "2024-04-27 17:00"),
        ("B.XQ", "2024-04-26", 12.0, 0.0, "2024-04-27 17:00"),
    )
    january_files = stocked.prices.read([day("2023-01-01")]).inputFiles()
    changes_df = interruptions.restart_until_done(
        lambda: repairs.apply_corrections(stocked, feed_df)
    )
    assert collect_rows(
        changes_df.select("ticker", "action", "replaced_rows", "old_close")
    ) == [("A.XQ", "update", 2, 11.0)]
    assert_same_rows(
        collect_closes(stocked.prices),
        [
            STORED_PRICES[0],
            ("A.XQ", "2024-04-26", 11.5),
            *STORED_PRICES[2:],
            STORED_PRICES[3],
        ],
    )
    assert stocked.prices.read([day("2023-01-01")]).inputFiles() == january_files


def test_backfill_interrupted_after_load_still_restates_returns(stocked, interruptions):
    repairs.update_monthly_returns(stocked)
    feed_df = feed(("A.XQ", "2024-03-15", 15.0, 0.0, "2024-04-27 17:00"))
    changes_df = interruptions.restart_until_done(
        lambda: repairs.backfill(stocked, feed_df)
    )
    assert collect_rows(
        changes_df.select("report_month", "action", "old_pct", "return_pct")
    ) == [(day("2024-04-01"), "update", 0.0, 50.0)]
    assert_same_rows(
        stocked.monthly_returns.read().select("return_pct"), [(0.0,)] * 5 + [(50.0,)]
    )


def test_archives_all_rows_of_untracked_tickers_once(stocked, interruptions):
    dirty_rows = [("B.XQ", None, NAN), STORED_PRICES[2], ("a.xq", "2024-01-02", None)]
    stocked.prices.append(prices(*dirty_rows))
    stocked.dividends.append(
        dividends(("A.XQ", "2024-01-02", 1.0), ("ONLY PAYS", "2024-01-02", 2.0))
    )
    baskets_df = baskets(["A.XQ"])
    interruptions.restart_until_done(
        lambda: repairs.archive_untracked_tickers(stocked, baskets_df)
    )
    version = stocked.prices.version()
    repairs.archive_untracked_tickers(stocked, baskets_df)

    assert stocked.prices.version() == version
    assert_same_rows(collect_closes(stocked.prices), STORED_PRICES[:2])
    assert_same_rows(
        collect_closes(stocked.archived_prices), STORED_PRICES[2:] + dirty_rows
    )
    assert collect_rows(stocked.dividends.read().select("ticker")) == [("A.XQ",)]
    assert collect_rows(stocked.archived_dividends.read().select("ticker")) == [
        ("ONLY PAYS",)
    ]
