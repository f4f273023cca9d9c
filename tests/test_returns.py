"""Tests for return calculations, using a price history small enough to verify by hand."""

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql.functions import expr, lit

from pacesetter import schemas
from pacesetter.operators import lookups, returns, study
from pacesetter.queries.returns import money_weighted_return
from pacesetter.sources.tables import read_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.samples import INF, NAN, day, dividends, make_df, prices


@pytest.fixture
def history():
    prices_df = prices(
        ("AAA.XQ", "2018-10-01", 32.0),
        ("AAA.XQ", "2018-10-31", 30.0),
        ("AAA.XQ", "2018-11-01", 30.5),
        ("AAA.XQ", "2019-10-31", 33.0),
        ("AAA.XQ", "2019-11-01", 40.0),
        ("UNPAID", "2018-10-31", 20.0),
        ("UNPAID", "2019-10-31", 25.0),
        ("HALTED", "2018-09-28", 10.0),
        ("HALTED", "2019-09-30", 10.5),
        ("YOUNG", "2019-10-31", 5.0),
        ("PAID-OUT", "2018-10-31", 1.0),
        ("PAID-OUT", "2019-10-31", 2.0),
    )
    dividends_df = dividends(
        ("AAA.XQ", "2018-10-31", 0.2),
        ("AAA.XQ", "2019-03-29", 0.25),
        ("AAA.XQ", "2019-10-31", 0.25),
        ("AAA.XQ", "2019-11-01", 0.3),
        ("HALTED", "2019-06-28", 0.5),
        ("HALTED", "2019-10-15", 0.1),
        *(
            ("PAID-OUT", f"2019-06-{day_of_month:02}", 0.1)
            for day_of_month in range(1, 11)
        ),
    )
    return prices_df, dividends_df


def test_trailing_returns_for_single_month(history):
    november_df = returns.compute_trailing_returns(*history).filter(
        "report_month = '2019-11-01'"
    )
    assert_same_rows(
        november_df.select(
            "ticker", "start_date", "end_date", "dividends", "return_pct"
        ),
        [
            (
                "AAA.XQ",
                day("2018-10-31"),
                day("2019-10-31"),
                0.5,
                (33 / 29.5 - 1) * 100,
            ),
            ("UNPAID", day("2018-10-31"), day("2019-10-31"), 0.0, 25.0),
            (
                "HALTED",
                day("2018-09-28"),
                day("2019-09-30"),
                0.5,
                (10.5 / 9.5 - 1) * 100,
            ),
            ("PAID-OUT", day("2018-10-31"), day("2019-10-31"), 1.0, None),
        ],
    )


def test_deduplicates_to_lowest_finite_value_per_day():
    prices_df = prices(
        *(("A", "2023-01-30", close) for close in (12.0, 10.0, 10.0, NAN, -INF, None)),
        ("A", "2023-01-31", NAN),
        ("A", None, 1.0),
        ("A", "2024-01-31", 18.0),
        ("A", "2024-02-01", 99.0),
    )
    dividends_df = dividends(
        *(("A", "2023-06-01", amount) for amount in (2.0, 1.0, 1.0, NAN, None)),
        ("A", None, 5.0),
    )
    assert collect_rows(
        returns.compute_trailing_returns(prices_df, dividends_df).select(
            "dividends", "return_pct"
        )
    ) == [(1.0, 100.0)]


def test_trailing_returns_have_no_lookahead_bias(spark, awkward_dir):
    full_dfs = read_tables(spark, awkward_dir, "prices", "dividends")
    truncated_dfs = [
        df.filter("snap_date < '2023-09-01'").repartition(5) for df in full_dfs
    ]
    assert_same_rows(
        returns.compute_trailing_returns(
            *truncated_dfs, through=lit(day("2023-09-01"))
        ),
        returns.compute_trailing_returns(*full_dfs).filter(
            "report_month <= '2023-09-01'"
        ),
    )


def test_leap_day_lookback_uses_end_of_february():
    prices_df = prices(
        ("A", "2023-02-28", 10.0), ("A", "2023-03-01", 20.0), ("A", "2024-02-29", 15.0)
    )
    assert collect_rows(
        returns.compute_daily_trailing_returns(prices_df, dividends())
    ) == [("A", day("2024-02-29"), day("2023-02-28"), 0.0, 50.0)]


def test_period_return_over_report_year_matches_trailing_return(history):
    requests_df = make_df(
        schemas.LOOKUPS,
        [
            (1, "AAA.XQ", "2018-11-01", "2019-11-01"),
            (2, "YOUNG", "2018-11-01", "2019-11-01"),
            (3, "AAA.XQ", "2019-11-01", "2018-11-01"),
        ],
    )
    assert_same_rows(
        lookups.compute_period_returns(requests_df, *history).select(
            "request_id", "status", "return_pct"
        ),
        [
            (1, "ok", (33 / 29.5 - 1) * 100),
            (2, "no_history", None),
            (3, "invalid", None),
        ],
    )


@pytest.mark.parametrize("include_start", [False, True])
def test_period_dividends_for_all_date_ranges_and_schedule_lengths(include_start):
    dates = [day("2024-01-01") + dt.timedelta(offset) for offset in range(12)]
    schedules = {
        str(count): {date: 2.0**i for i, date in enumerate(dates[1 : count + 1])}
        for count in range(10)
    }
    periods = list(enumerate(itertools.product(schedules, dates, dates)))
    expected = []
    for request_id, (ticker, start, end) in periods:
        first_date = start if include_start else start + dt.timedelta(1)
        amounts = [
            amount
            for date, amount in schedules[ticker].items()
            if first_date <= date <= end
        ]
        expected.append((request_id, len(amounts), sum(amounts) or None))
    actual_df = lookups.compute_period_dividends(
        make_df(
            schemas.LOOKUPS, [(request_id, *period) for request_id, period in periods]
        ),
        dividends(
            *(
                (ticker, *payment)
                for ticker, schedule in schedules.items()
                for payment in schedule.items()
            )
        ),
        include_start=include_start,
    )
    assert_same_rows(actual_df, expected)


def test_errors_against_published_return_for_all_nine_methods(history):
    prices_df, dividends_df = history
    adjusted_df = prices_df.withColumn(
        "close_adj", expr("IF(year(snap_date) = 2018, close - 0.9, close)")
    )
    published_df = make_df(schemas.PUBLISHED_RETURNS, [("AAA.XQ", "2019-10-01", 12.13)])
    errors_df = study.compute_method_errors(
        study.compute_returns_by_method(adjusted_df, dividends_df), published_df
    )
    assert_same_rows(
        study.pivot_errors_by_convention(errors_df).drop(
            "ticker", "month", "published_pct"
        ),
        [
            ("close", -9.0, -2.1, -3.9),
            ("close_adj", -6.0, 1.3, -0.6),
            ("close_dividends", -6.7, 0.5, -2.1),
        ],
    )
    best_method_df = study.rank_methods(errors_df).filter("rank = 1")
    assert collect_rows(best_method_df.select("convention", "basis")) == [
        ("same_last_last", "close_dividends")
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_money_weighted_return_discounts_cash_flows_to_purchase_price(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)

    def load_positive_series(table: str, value_col: str) -> dict[str, list]:
        query = f"""SELECT ticker, snap_date, min({value_col}) FROM {table}
                     WHERE snap_date IS NOT NULL AND isfinite({value_col}) AND {value_col} > 0 GROUP BY ALL ORDER BY ALL"""
        series_by_ticker = {}
        for ticker, *observation in collect_rows(run_sql(data_dir, query)):
            series_by_ticker.setdefault(ticker, []).append(observation)
        return series_by_ticker

    closes = load_positive_series("prices", "close")
    payouts = load_positive_series("dividends", "amount")
    actual_rows = collect_rows(money_weighted_return(spark, data_dir))
    eligible_tickers = [
        ticker
        for ticker, series in closes.items()
        if (series[-1][0] - series[0][0]).days >= 365
    ]
    assert sorted(row[0] for row in actual_rows) == sorted(eligible_tickers)
    for ticker, start, end, payment_count, growth in actual_rows:
        payments = [
            (date, amount)
            for date, amount in payouts.get(ticker, [])
            if start < date <= end
        ]
        present_value = sum(
            amount / growth ** ((date - start).days / 365)
            for date, amount in [*payments, closes[ticker][-1]]
        )
        assert (start, end, payment_count) == (
            closes[ticker][0][0],
            closes[ticker][-1][0],
            len(payments),
        )
        assert present_value == pytest.approx(closes[ticker][0][1], rel=1e-11)


def test_money_weighted_return_converges_for_extreme_rates():
    end = day("2020-01-01") + dt.timedelta(730)
    prices_df = prices(
        ("UP", "2020-01-01", 1.0),
        ("UP", end, 1.0),
        ("DOWN", "2020-01-01", 1e12),
        ("DOWN", end, 1e-12),
    )
    actual_df = returns.compute_money_weighted_returns(
        prices_df, dividends(("UP", "2020-01-02", 3.0))
    )
    growth = dict(collect_rows(actual_df.select("ticker", "annual_growth")))
    assert math.isclose(growth["UP"], 3.0**365) and math.isclose(growth["DOWN"], 1e-12)
