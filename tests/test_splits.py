import datetime as dt

import pytest

from pacesetter import schemas
from pacesetter.operators.splits import (
    filter_confirmed_splits,
    find_splits,
    adjust_for_splits,
)
from pacesetter.operators.study import compare_dividend_treatments
from pacesetter.plans.repairs import apply_corrections, backfill, repair_splits
from pacesetter.queries.loads import repair_split_history
from pacesetter.queries.quality import unit_splits
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import day, dividends, feed, make_df, prices

DAYS = [day("2023-01-01") + dt.timedelta(offset) for offset in range(430)]
STEP = day("2023-06-15")
SECOND_STEP = day("2023-09-15")


def history(ticker: str, price_levels: dict[dt.date, float | None]) -> list[tuple]:
    """Build daily closes that start at 60 and step to each price level on its date. None produces null closes."""
    rows, close = [], 60.0
    for date in DAYS:
        close = price_levels.get(date, close)
        rows.append((ticker, date, close))
    return rows


def published(returns: dict[str, float]):
    return make_df(
        schemas.PUBLISHED_RETURNS,
        [(ticker, "2024-01-01", return_pct) for ticker, return_pct in returns.items()],
    )


def test_distinguishes_splits_from_crashes_dividends_bad_ticks_and_halts():
    def offset_date(days: int) -> dt.date:
        return STEP + dt.timedelta(days)

    cases = {
        "SPLIT": {STEP: 20.2},
        "MERGED": {STEP: 240.0},
        "SMALL SPLIT": {STEP: 40.0},
        "SPLIT ON A BAD TICK": {offset_date(-1): 6000.0, STEP: 30.0},
        "SPLIT IN A HALT": {offset_date(-60): None, STEP: 30.0},
        "CRASH": {STEP: 30.0},
        "FALL": {STEP: 40.0},
        "PAYOUT": {STEP: 30.0},
        "TWO BAD TICKS": {STEP: 600.0, offset_date(2): 60.0},
        "BAD LAST TICK": {DAYS[-1]: 600.0},
        "HALT": {offset_date(-60): None, STEP: 30.0},
    }
    prices_df = prices(
        *(
            row
            for ticker, price_levels in cases.items()
            for row in history(ticker, price_levels)
        )
    )
    published_df = published(
        {"SPLIT": 1.0, "SMALL SPLIT": 0.0, "SPLIT IN A HALT": 0.0, "CRASH": -50.0}
    )
    assert_same_rows(
        find_splits(prices_df, dividends(("PAYOUT", STEP, 30.0)), published_df).drop(
            "observed_ratio"
        ),
        [
            ("SPLIT", STEP, 1 / 3, "published"),
            ("MERGED", STEP, 4.0, "unconfirmed"),
            ("FALL", STEP, 2 / 3, "unconfirmed"),
            ("HALT", STEP, 0.5, "unconfirmed"),
            ("BAD LAST TICK", DAYS[-1], 10.0, "unconfirmed"),
            ("SMALL SPLIT", STEP, 2 / 3, "published"),
            ("SPLIT ON A BAD TICK", STEP, 0.5, "unconfirmed"),
            ("SPLIT IN A HALT", STEP, 0.5, "published"),
        ],
    )


def test_published_returns_confirm_simple_split_ratios_including_at_history_boundaries():
    start, end = day("2023-01-31"), day("2024-01-31")
    injected_splits = [
        (STEP, factor) for factor in (4 / 5, 3 / 4, 1 / 9, 100.0, 10 / 11, 7 / 5)
    ]
    injected_splits += [
        (start + dt.timedelta(offset), 0.5) for offset in (1, 2, 364, 365)
    ]
    rows = [
        row
        for fund_id, (date, factor) in enumerate(injected_splits)
        for row in history(str(fund_id), {date: 60.3 * factor})
    ]
    published_df = published(
        {str(fund_id): 0.5 for fund_id in range(len(injected_splits))}
    )
    splits_df = find_splits(
        prices(*(row for row in rows if start <= row[1] <= end)),
        dividends(),
        published_df,
    )
    assert_same_rows(
        splits_df.drop("observed_ratio"),
        [
            (str(fund_id), *split, "published")
            for fund_id, split in enumerate(injected_splits)
        ],
    )


def test_crash_in_same_year_as_split_is_not_flagged():
    prices_df = prices(*history("A", {STEP: 20.0, SECOND_STEP: 10.0}))
    splits_df = find_splits(prices_df, dividends(), published({"A": -50.0}))
    assert_same_rows(
        splits_df.drop("observed_ratio"), [("A", STEP, 1 / 3, "published")]
    )


def test_repair_rewrites_only_confirmed_tickers_and_later_loads_stay_adjusted(store):
    gap_date = day("2023-02-01")
    correction_date = day("2023-01-31")
    unadjusted_rows = [row for row in history("A", {STEP: 30.0}) if row[1] != gap_date]
    store.prices.append(prices(*unadjusted_rows, *history("CRASH", {STEP: 31.2})))
    assert collect_rows(
        repair_splits(store, published({"A": 0.0})).select("ticker")
    ) == [("A",)]
    assert store.prices.written(store.prices.last_label()).count() == sum(
        row[1] < day("2023-07-01") for row in unadjusted_rows
    )

    apply_corrections(store, feed(("A", correction_date, 61.0, 0.0, "2023-02-01")))
    backfill(store, feed(("A", gap_date, 60.0, 1.0, "2023-02-01")))
    expected_closes = [("A", 30.0), ("A", 30.5), ("CRASH", 60.0), ("CRASH", 31.2)]
    assert_same_rows(
        store.prices.read().select("ticker", "close").distinct(), expected_closes
    )
    assert collect_rows(store.dividends.read()) == [("A", gap_date, 0.5)]


def test_split_adjusted_legacy_histories_match_published_returns(spark, large_dir):
    table_names = ("prices", "dividends", "published_returns")
    prices_df, dividends_df, published_df = (
        spark.read.parquet(f"{large_dir}/legacy_{name}.parquet") for name in table_names
    )

    def compute_mismatch_rate(*history_dfs) -> float:
        comparison_df = compare_dividend_treatments(*history_dfs, published_df)
        return comparison_df.selectExpr(
            "avg(int(abs(reinvested_pct - published_pct) > 10))"
        ).first()[0]

    splits_df = filter_confirmed_splits(
        find_splits(prices_df, dividends_df, published_df)
    )
    assert compute_mismatch_rate(prices_df, dividends_df) > 0.2
    assert (
        compute_mismatch_rate(
            adjust_for_splits(prices_df, splits_df),
            adjust_for_splits(dividends_df, splits_df),
        )
        < 0.02
    )


def test_two_splits_are_applied_exactly_once_across_restarts(store, interruptions):
    store.prices.append(
        prices(
            *history("A", {STEP: 30.0, SECOND_STEP: 10.0}),
            ("A", None, 7.0),
            ("B", STEP, 5.0),
        )
    )
    store.dividends.append(
        dividends(
            ("A", "2023-03-01", 0.6), ("A", "2023-07-01", 0.3), ("A", "2023-12-01", 0.1)
        )
    )
    assert (
        interruptions.restart_until_done(
            lambda: repair_splits(store, published({"A": 3.0}))
        ).count()
        == 2
    )
    assert collect_rows(repair_splits(store, published({"A": 3.0}))) == []
    assert_same_rows(store.dividends.read().select("amount"), [(0.1,)] * 3)
    assert_same_rows(
        store.prices.read().select("ticker", "close", "volume").distinct(),
        [
            ("A", 10.0, 600),
            ("A", 10.0, 300),
            ("A", 10.0, 100),
            ("A", 7.0, 100),
            ("B", 5.0, 100),
        ],
    )
    assert store.prices.read().count() == len(DAYS) + 2


def test_repaired_returns_match_published_returns(spark, medium_dir):
    repaired_pdf = repair_split_history(spark, medium_dir).toArrow().to_pandas()
    assert (
        set(repaired_pdf.ticker)
        == {
            row.ticker
            for row in filter_confirmed_splits(unit_splits(spark, medium_dir)).collect()
        }
        != set()
    )
    for _, ticker_pdf in repaired_pdf.groupby("ticker"):
        assert (ticker_pdf.stored_pct - ticker_pdf.published_pct).abs().median() > 30
        assert (
            ticker_pdf.repaired_pct - ticker_pdf.published_pct
        ).median() == pytest.approx(0, abs=1)
