"""Monthly and daily trailing total returns per ticker, and related fund performance metrics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    asc_nulls_first,
    col,
    count,
    desc,
    desc_nulls_last,
    exp,
    explode,
    expr,
    last,
    lead,
    least,
    product,
    struct,
    when,
)

from pacesetter.functions.dates import month_range
from pacesetter.functions.returns import (
    sum_dividends_between,
    sum_payouts,
    filter_payouts_between,
    return_between,
    total_return_pct,
)
from pacesetter.operators import series
from pacesetter.operators.skew import salted_join

YEAR_MONTHS = 12

_DAYS_PER_YEAR = 365
_NEWTON_STEPS = 64
_NEWTON_TOLERANCE = 1e-13
_MAX_RESIDUAL = 1e-9


def build_month_marks(
    prices: DataFrame,
    dividends: DataFrame,
    through: Column | None = None,
    ahead: int = 0,
) -> DataFrame:
    """Return the `mark` of each ticker's last close before each `report_month`, regardless of its age.

    Each ticker has a row for every month after that of its first close, with months without trades forward-filled.
    This lets `mark_at` use row offsets as month offsets.

    Args:
        through: a date in the last report month. Defaults to the date of the latest valid close across all tickers.
        ahead: number of additional months to generate after `through`.
    """
    month_end_closes = series.get_month_end_closes(prices)
    if through is None:
        through = month_end_closes.agg(F.max("snap_date")).scalar()
    last_month = add_months(through, ahead)
    return (
        series.with_marks(month_end_closes, dividends)
        .withColumn(
            "serves_through",
            least(lead("month").over(series.ticker_date_window()), last_month),
        )
        .select(
            "ticker",
            explode(month_range("month", "serves_through")).alias("report_month"),
            "mark",
        )
    )


def mark_at(months: int) -> Column:
    """Return the ticker's mark `months` later, or earlier if negative. Applies to `build_month_marks` output."""
    return lead("mark", months).over(
        Window.partitionBy("ticker").orderBy("report_month")
    )


def compute_trailing_returns(
    prices: DataFrame, dividends: DataFrame, through: Column | None = None
) -> DataFrame:
    """Compute the 12-month total return for each ticker and report month with a year of price history.

    The period runs from the last close before the same month a year earlier to the last close before the report month.
    It includes dividends after the start date, up to and including the end date. See `build_month_marks` for `through`.
    """
    start, end = col("start"), col("mark")
    return (
        build_month_marks(prices, dividends, through)
        .withColumn("start", mark_at(-YEAR_MONTHS))
        .filter("start IS NOT NULL")
        .withColumns(
            {
                "dividends": sum_dividends_between(start, end),
                "return_pct": return_between(start, end),
            }
        )
        .selectExpr(
            "ticker",
            "report_month",
            "start.snap_date AS start_date",
            "mark.snap_date AS end_date",
            "start.close AS start_close",
            "mark.close AS end_close",
            "dividends",
            "return_pct",
        )
    )


def compute_lookback_returns(
    prices: DataFrame, dividends: DataFrame, lookbacks: Sequence[int]
) -> DataFrame:
    """Compute the total return per ticker, report month and `lookback_months` period."""
    start_marks = [
        struct(expr(f"{months}L AS lookback_months"), mark_at(-months).alias("start"))
        for months in lookbacks
    ]
    return (
        build_month_marks(prices, dividends)
        .withColumn("starts", array(*start_marks))
        .selectExpr("ticker", "report_month", "mark", "inline(starts)")
        .withColumn("return_pct", return_between(col("start"), col("mark")))
        .drop("start", "mark")
    )


def compute_returns_with_outcome(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Compute the trailing `return_pct` per ticker and report month, with the forward performance over that month.

    `forward_pct` is the total return to the month's last close. `forward_change` is the price-only return, as a
    fraction of a positive starting price. Each of the three is null where undefined. `growth` is the investment's
    growth factor, which defaults to 1 unless both closes and the starting close net of dividends are positive.
    """
    mark = col("mark")
    next_mark = expr("IF(next.snap_date >= report_month, next, NULL)")
    net_cost = mark["close"] - sum_dividends_between(mark, next_mark)
    growth = when(
        (mark["close"] > 0) & (next_mark["close"] > 0) & (net_cost > 0),
        next_mark["close"] / net_cost,
    )
    return (
        build_month_marks(prices, dividends, ahead=1)
        .withColumns({"start": mark_at(-YEAR_MONTHS), "next": mark_at(1)})
        .filter("next IS NOT NULL")
        .select(
            "ticker",
            "report_month",
            return_between(col("start"), mark).alias("return_pct"),
            return_between(mark, next_mark).alias("forward_pct"),
            when(mark["close"] > 0, next_mark["close"] / mark["close"] - 1).alias(
                "forward_change"
            ),
            growth.otherwise(1.0).alias("growth"),
        )
    )


def compute_daily_trailing_returns(
    prices: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Compute the total return to each trading day from the last close on or before the same date a year earlier."""
    # Encoding dates as yyyymmdd makes one year a constant offset of 10,000, even across leap years.
    year_ago_window = (
        Window.partitionBy("ticker")
        .orderBy(
            expr("year(snap_date) * 10000 + month(snap_date) * 100 + day(snap_date)")
        )
        .rangeBetween(Window.unboundedPreceding, -10_000)
    )
    start, end = col("start"), col("mark")
    return (
        series.with_marks(series.get_daily_closes(prices), dividends)
        .withColumn("start", last("mark").over(year_ago_window))
        .filter("start IS NOT NULL")
        .select(
            "ticker",
            "snap_date",
            start["snap_date"].alias("start_date"),
            sum_dividends_between(start, end).alias("dividends"),
            return_between(start, end).alias("return_pct"),
        )
    )


def compute_point_in_time_returns(
    requests: DataFrame, closes: DataFrame, payouts: DataFrame, as_of_col: str
) -> DataFrame:
    """Add the point-in-time trailing `return_pct` for each request's `ticker` and `report_month`.

    Args:
        closes: one row per ticker and day, with `close` and `fetched_at`. A null `fetched_at` means always available.
        payouts: like `closes`, with `amount` instead of `close`.
        as_of_col: the column of `requests` that holds the as-of timestamp. Rows fetched later are ignored.
    """
    histories = (
        closes.groupBy("ticker")
        .agg(expr("collect_list(struct(snap_date, close, fetched_at)) AS closes"))
        .join(series.build_payout_schedules(payouts), "ticker", "left")
    )
    is_available = f"(day.fetched_at IS NULL OR day.fetched_at <= {as_of_col})"

    def last_close_before(cutoff: str) -> Column:
        return expr(
            f"array_max(filter(closes, day -> day.snap_date < {cutoff} AND {is_available}))"
        )

    start, end = col("start"), col("end")
    available_payouts = expr(f"filter(schedule, day -> {is_available})")
    total_payout = sum_payouts(
        filter_payouts_between(available_payouts, start["snap_date"], end["snap_date"])
    )
    return (
        salted_join(requests, histories, ["ticker"], "left")
        .withColumn(
            "start", last_close_before(f"add_months(report_month, -{YEAR_MONTHS})")
        )
        .withColumn("end", last_close_before("report_month"))
        .select(
            *requests.columns,
            total_return_pct(start["close"], end["close"], total_payout).alias(
                "return_pct"
            ),
        )
    )


def compute_adjusted_closes(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """Back-adjust each close for all later dividends as `rebuilt_adj`, with their count as `later_dividends`.

    A dividend's adjustment factor is 1 - amount / previous close. Dividends are ignored if they aren't positive, are
    at least the previous close, or have no previous close.
    """
    # Within a day, the dividend sorts before the close in the ascending window and after it in the descending one.
    asc_window = Window.partitionBy("ticker").orderBy(
        "snap_date", asc_nulls_first("close")
    )
    desc_window = Window.partitionBy("ticker").orderBy(
        desc("snap_date"), desc_nulls_last("close")
    )
    return (
        series.union_closes_and_dividends(series.get_daily_closes(prices), dividends)
        .withColumn("price", last("close", ignorenulls=True).over(asc_window))
        .withColumn(
            "factor",
            expr("IF(amount > 0 AND amount < price, 1 - amount / price, NULL)"),
        )
        .withColumns(
            {
                "scale": product("factor").over(desc_window),
                "later_dividends": count("factor").over(desc_window),
            }
        )
        .filter("close IS NOT NULL")
        .selectExpr(
            "ticker",
            "snap_date",
            "close",
            "close * coalesce(scale, 1) AS rebuilt_adj",
            "later_dividends",
        )
    )


def compute_money_weighted_returns(
    prices: DataFrame, dividends: DataFrame
) -> DataFrame:
    """Compute the internal rate of return (IRR) of each fund with at least a year of history.

    Assumes one unit is bought at the first positive close, receives all positive dividends and is sold at the last
    positive close. `annual_growth` expresses the rate as an annual growth factor.
    """
    holdings = (
        series.filter_valid_rows(prices.filter("close > 0"), "close")
        .groupBy("ticker")
        .agg(
            expr("min(struct(snap_date, close)) AS bought"),
            expr(
                "max_by(struct(snap_date, close AS amount), struct(snap_date, -close)) AS sold"
            ),
        )
        .filter(f"datediff(sold.snap_date, bought.snap_date) >= {_DAYS_PER_YEAR}")
    )
    schedules = series.build_payout_schedules(
        series.get_daily_dividends(dividends.filter("amount > 0"))
    )
    cash_flows_sql = f"""transform(array_append(schedule, sold), flow -> struct(
        datediff(flow.snap_date, bought.snap_date) / {_DAYS_PER_YEAR} AS years,
        ln(flow.amount) - ln(bought.close) AS log_share))"""
    return (
        holdings.join(schedules, "ticker", "left")
        .withColumn(
            "schedule",
            filter_payouts_between(
                "schedule", col("bought.snap_date"), col("sold.snap_date")
            ),
        )
        .withColumn("flows", expr(cash_flows_sql))
        .withColumn("annual_growth", exp(_solve_log_rate("flows")))
        .selectExpr(
            "ticker",
            "bought.snap_date AS first_date",
            "sold.snap_date AS last_date",
            "bigint(size(schedule)) AS payments",
            "annual_growth",
        )
    )


def _solve_log_rate(cash_flows_col: str) -> Column:
    """Solve for the rate at which exp(log_share - rate * years) sums to 1 over an array of cash flows.

    Applies Newton's method to the logarithm of the sum, which is convex and decreasing. The initial guess is the
    highest rate implied by any single cash flow, so the iteration converges from below and no term can overflow.
    """
    present_value = "exp(flow.log_share - guess.rate * flow.years)"
    return expr(
        f"""aggregate(
            sequence(1, {_NEWTON_STEPS}),
            struct(array_max(transform({cash_flows_col}, flow -> flow.log_share / flow.years)) AS rate, 1D AS gap),
            (guess, step) -> IF(guess.gap < {_NEWTON_TOLERANCE}, guess, aggregate(
                {cash_flows_col},
                struct(0D AS value, 0D AS slope),
                (sums, flow) -> struct(
                    sums.value + {present_value} AS value, sums.slope + {present_value} * flow.years AS slope),
                sums -> struct(guess.rate + ln(sums.value) * sums.value / sums.slope AS rate, ln(sums.value) AS gap))),
            guess -> IF(guess.gap < {_MAX_RESIDUAL}, guess.rate, raise_error('a rate of return did not converge')))"""
    )
