"""Tests on small inputs with hand-calculated expected results."""

import pytest

from pacesetter import schemas
from pacesetter.models import clusters
from pacesetter.operators import lookups, quality, ranking, reports, returns, series
from pacesetter.operators.baskets import members, build_universe
from pacesetter.operators.feed import find_late_bars, find_restatements
from pacesetter.operators.quotes import summarize_page_health
from pacesetter.sources.tables import read_table
from tests.comparing import assert_same_rows, collect_rows
from tests.samples import (
    NAN,
    baskets,
    day,
    dividends,
    feed,
    make_df,
    pages,
    prices,
    parse_timestamp,
)

CLOSES = [
    ("A", "2024-01-02", 9.0),
    ("A", "2024-01-31", 10.5),
    ("A", "2024-01-31", 10.0),
    ("A", "2024-02-01", NAN),
    ("A", "2024-03-04", 12.0),
]


def make_lookup_requests(*periods: tuple):
    return make_df(
        schemas.LOOKUPS,
        [(request_id, *period) for request_id, period in enumerate(periods)],
    )


def month_ends(**closes_by_ticker: dict[str, float]):
    return prices(
        *(
            (ticker, f"{month}-28", close)
            for ticker, closes in closes_by_ticker.items()
            for month, close in closes.items()
        )
    )


def test_prior_close_is_strictly_earlier_with_unbounded_lookback():
    end_dates = ("2024-03-04", "2024-01-31", "2024-01-02")
    requests_df = make_lookup_requests(
        *(("A", None, end) for end in end_dates), ("a", None, "2025-01-01")
    )
    expected = [
        (0, day("2024-01-31"), 10.0),
        (1, day("2024-01-02"), 9.0),
        (2, None, None),
        (3, None, None),
    ]
    assert_same_rows(
        lookups.lookup_prior_closes(requests_df, prices(*CLOSES)), expected
    )


def test_next_month_close_is_first_close_in_any_later_month():
    requests_df = make_lookup_requests(
        *(("A", start, None) for start in ("2023-12-31", "2024-01-01", "2024-03-01"))
    )
    expected = [
        (0, day("2024-01-02"), 9.0),
        (1, day("2024-03-04"), 12.0),
        (2, None, None),
    ]
    assert_same_rows(
        lookups.lookup_next_month_closes(requests_df, prices(*CLOSES)), expected
    )


def test_close_on_date_requires_exact_date_match():
    requests_df = make_lookup_requests(
        ("A", "2024-01-31", "2024-02-01"), ("A", "2024-01-03", "2024-03-04")
    )
    assert_same_rows(
        lookups.lookup_closes_on_dates(requests_df, prices(*CLOSES)),
        [(0, 10.0, None), (1, None, 12.0)],
    )


def test_month_bounds():
    bounds_df = series.get_month_bounds(prices(*CLOSES)).select(
        "month", "first_bar.close", "last_bar.close", "trading_days"
    )
    assert_same_rows(
        bounds_df,
        [(day("2024-01-01"), 9.0, 10.0, 2), (day("2024-03-01"), 12.0, 12.0, 1)],
    )


@pytest.mark.parametrize("outlier", [1e12, 1e17, -1e303])
def test_outlier_dividend_does_not_affect_other_periods(outlier):
    prices_df = prices(
        ("A", "2023-01-31", 10.12345),
        ("A", "2024-01-31", 11.0),
        ("A", "2024-02-01", 11.0),
    )
    dividends_df = dividends(
        ("A", "2021-01-04", outlier),
        ("A", "2023-06-01", 0.12345),
        ("A", "2024-06-03", outlier),
    )
    year_request_df = make_lookup_requests(("A", "2023-02-01", "2024-02-01"))
    for result_df in (
        returns.compute_trailing_returns(prices_df, dividends_df),
        returns.compute_daily_trailing_returns(prices_df, dividends_df),
        lookups.compute_period_returns(year_request_df, prices_df, dividends_df),
    ):
        assert_same_rows(
            result_df.select("dividends", "return_pct").distinct(), [(0.12345, 10.0)]
        )
    requests_df = make_lookup_requests(
        ("A", "2023-02-01", "2024-02-01"), ("A", "2021-01-01", "2022-01-01")
    )
    for include_start in (False, True):
        result_df = lookups.compute_period_dividends(
            requests_df, dividends_df, include_start=include_start
        )
        assert sorted(collect_rows(result_df)) == [(0, 1, 0.12345), (1, 1, outlier)]


def test_dividend_adjusts_all_earlier_closes():
    prices_df = prices(
        ("A", "2024-01-02", 10.0), ("A", "2024-01-03", 8.0), ("A", "2024-01-05", 7.0)
    )
    dividends_df = dividends(
        ("A", "2024-01-01", 1.0), ("A", "2024-01-03", 1.0), ("A", "2024-01-04", 2.0)
    )
    result_df = returns.compute_adjusted_closes(prices_df, dividends_df).select(
        "close", "rebuilt_adj", "later_dividends"
    )
    assert_same_rows(
        result_df, [(10.0, 10 * 0.9 * 0.75, 2), (8.0, 6.0, 1), (7.0, 7.0, 0)]
    )


def test_summary_pivots_funds_in_rank_order():
    rows = [("A.X", "2024-01-01", -0.5), ("B", "2024-01-01", 7.126)]
    returns_df = make_df("ticker STRING, report_month DATE, return_pct DOUBLE", rows)
    leaderboard_df = ranking.build_leaderboard(
        ranking.entries(build_universe(baskets(["A.X", "B"])), returns_df)
    )
    result_df = reports.build_summary_rows(leaderboard_df).select(
        "field", "width", "cells"
    )
    assert_same_rows(
        result_df,
        [("Symbol", 2, "B|A"), ("YTD", 2, "7.13|-0.50"), ("Desc", 2, "Fund B|Fund A")],
    )


@pytest.fixture
def race():
    """Return month-end prices for two funds with a change of leader.

    A leads at the start of February, then falls 50% while B gains 10%.
    B leads at the start of March, then doubles.
    """
    return month_ends(
        A={
            "2023-01": 10.0,
            "2023-12": 20.0,
            "2024-01": 20.0,
            "2024-02": 10.0,
            "2024-03": 10.0,
        },
        B={
            "2023-01": 10.0,
            "2023-12": 8.0,
            "2024-01": 10.0,
            "2024-02": 11.0,
            "2024-03": 22.0,
        },
    )


def test_leader_outcome_uses_one_month_forward_return(race):
    result_df = ranking.compute_leader_outcomes(
        members(baskets(["A", "B"])),
        returns.compute_returns_with_outcome(race, dividends()),
    )
    expected = [
        (1, day("2024-02-01"), "A", -50.0, -20.0, 2, 2),
        (1, day("2024-03-01"), "B", 100.0, 50.0, 2, 1),
    ]
    assert_same_rows(result_df, expected)


def test_backtest_compares_rotation_with_buy_and_hold(race):
    result_df = ranking.backtest(
        members(baskets(["A", "B"])),
        returns.compute_returns_with_outcome(race, dividends()),
    )
    expected = [
        (1, day("2024-02-01"), "A", 0.5, 0.8, 1.0, 0),
        (1, day("2024-03-01"), "B", 1.0, 1.35, 1.0, 1),
    ]
    assert_same_rows(result_df, expected)


def test_shorter_lookback_can_select_different_leader(race):
    entries_df = ranking.entries(
        members(baskets(["A", "B"])),
        returns.compute_lookback_returns(race, dividends(), (1, 12)),
    )
    result_df = (
        ranking.find_lookback_leaders(entries_df)
        .filter("report_month = '2024-02-01'")
        .drop(*schemas.REPORT_KEY)
    )
    assert_same_rows(result_df, [(1, "B", 25.0, False), (12, "A", 100.0, True)])


def test_computed_and_quoted_leaders_can_differ():
    schema = "basket_id LONG, report_month DATE, ticker STRING, ordinal INT, return_pct DOUBLE, quoted_pct DOUBLE"
    entries_df = make_df(
        schema,
        [(1, "2024-01-01", "A", 0, 9.0, 8.0), (1, "2024-01-01", "B", 1, 7.0, 8.5)],
    )
    assert collect_rows(ranking.compare_leaders(entries_df)) == [
        (1, day("2024-01-01"), 2, "A", "B", False, 0.5)
    ]


def test_gap_counts_only_trading_days_on_same_exchange():
    dates_by_ticker = {
        "A.X": ["01-30", "03-01"],
        "B.X": ["01-30", "01-31", "02-15", "03-01"],
        "C.Y": ["02-01"],
    }
    prices_df = prices(
        *(
            (ticker, f"2024-{date}", 1.0)
            for ticker, dates in dates_by_ticker.items()
            for date in dates
        )
    )
    assert collect_rows(quality.find_trading_gaps(prices_df)) == [
        ("A.X", day("2024-01-30"), day("2024-03-01"), 2, 1)
    ]


def test_price_jumps_are_classified_by_subsequent_closes():
    closes = [10.0, 100.0, 10.0, 10.0, 5.0, 5.0, 20.0]
    prices_df = prices(
        *(("A", f"2024-01-1{n}", close) for n, close in enumerate(closes))
    )
    result_df = quality.find_price_jumps(prices_df).selectExpr(
        "day(snap_date)", "ratio", "kind"
    )
    assert_same_rows(
        result_df,
        [
            (11, 10.0, "spike"),
            (12, 0.1, "recovery"),
            (14, 0.5, "shift"),
            (16, 4.0, "open"),
        ],
    )


def test_suspect_dividends_report_each_failed_check():
    payouts = [
        ("2024-01-02", 0.0),
        ("2024-01-31", 0.1),
        ("2024-01-31", 0.2),
        ("2024-02-01", 2.5),
        ("2024-03-04", 2.4),
    ]
    result_df = quality.find_suspect_dividends(
        prices(*CLOSES), dividends(*(("A", *payout) for payout in payouts))
    )
    expected = [("nonpositive", 0.0, None), ("conflicting", 0.1, 9.0)]
    expected += [("outsized", 2.5, 10.0), ("no_close_that_day", 2.5, 10.0)]
    assert_same_rows(result_df.select("problem", "amount", "previous_close"), expected)


def test_reverted_close_counts_as_two_revisions():
    fetches = [
        ("A", "2024-05-01", close, 0.0, f"2024-05-0{n}")
        for n, close in enumerate([5.0, 6.0, NAN, 5.0, 5.0], 1)
    ]
    result_df = find_restatements(
        feed(*fetches, ("B", "2024-05-01", 1.0, 0.0, "2024-05-01"))
    )
    assert collect_rows(result_df) == [
        ("A", day("2024-05-01"), 4, 2, 5.0, 5.0, parse_timestamp("2024-05-04"))
    ]


def test_bar_is_late_if_newer_bar_was_fetched_earlier():
    arrivals = [
        ("05-20", "05-20"),
        ("05-01", "05-20"),
        ("05-13", "05-21"),
        ("05-12", "05-21"),
        ("05-01", "05-22"),
    ]
    result_df = find_late_bars(
        feed(
            *(
                ("A", f"2024-{date}", 1.0, 0.0, f"2024-{fetched}")
                for date, fetched in arrivals
            )
        )
    )
    assert_same_rows(
        result_df.select("days_behind", "beyond_overlap"), [(7, False), (8, True)]
    )


def test_log_audit_flags_missing_and_repeated_months_but_not_exact_duplicates():
    log_entries = [
        ("01-01", "01-02"),
        ("01-01", "01-02"),
        ("03-01", "03-02"),
        ("03-01", "03-05"),
    ]
    result_df = reports.audit_report_log(
        make_df(
            schemas.REPORT_LOG,
            [(1, f"2024-{month}", f"2024-{sent_at}") for month, sent_at in log_entries],
        )
    )
    assert_same_rows(
        result_df,
        [(1, day("2024-02-01"), 0, "lost"), (1, day("2024-03-01"), 2, "repeated")],
    )


def test_page_health_counts_pages_by_parse_outcome():
    # The pages are synthetic.
    url = "https://quotes.example/A?p=A"
    invalid_rows = [
        (7, url, "2024-04-09", ""),
        (8, url, "2024-04-09", "Busy"),
        (9, "about:blank", "2024-04-09", ""),
    ]
    pages_df = pages(("A", "2024-04-09", "0.1"), ("A", "2024-04-09", "null")).union(
        make_df(schemas.QUOTE_PAGES, invalid_rows)
    )
    outcomes = ["readable", "no_figure", "empty", "no_marker", "other_address"]
    assert_same_rows(
        summarize_page_health(pages_df),
        [(day("2024-04-09"), outcome, 1, 0.2) for outcome in outcomes],
    )


def test_money_weighted_return_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(returns, "_NEWTON_STEPS", 1)
    prices_df = prices(("A", "2022-01-03", 10.0), ("A", "2024-01-03", 10.0))
    with pytest.raises(Exception, match="did not converge"):
        returns.compute_money_weighted_returns(
            prices_df, dividends(("A", "2023-01-03", 5.0))
        ).collect()


def test_clustering_raises_on_non_convergence(spark, medium_dir, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        clusters.cluster_funds(read_table(spark, medium_dir, "prices"))
