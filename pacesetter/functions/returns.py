"""Total return calculations and the two dividend representations they use.

A *mark* is a struct of `snap_date`, `close` and the fund's cumulative dividends through that date. The return between
two dates needs only their marks, which avoids a range join between prices and dividends. Regular amounts are summed
exactly as integer micros in `paid`. Amounts too large for that are collected in `outsized` and summed only within the
requested period, so a dividend never affects a period that doesn't contain it.

A *schedule* is an array of one fund's payouts sorted by `snap_date`. It supports arbitrary date ranges.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    collect_list,
    date_sub,
    expr,
    try_divide,
    when,
)
from pyspark.sql.window import WindowSpec

from pacesetter.functions.numbers import from_micros, to_micros

# Amounts up to this limit cannot overflow a 64-bit sum of micros, even if paid on every calendar date.
MAX_REGULAR_DIVIDEND = 1e6


def total_return_pct(
    start_price: Column, end_price: Column, dividends: Column | float = 0.0
) -> Column:
    """Compute the percentage return on the start price minus dividends, or null if that adjusted price is zero."""
    return (try_divide(end_price, start_price - dividends) - 1) * 100


def cumulative_dividends(amount: Column, window: WindowSpec) -> list[Column]:
    """Compute a mark's `paid` and `outsized` fields over a window of a fund's daily rows. `amount` may be null."""
    paid = F.sum(to_micros(_regular_amount_or_zero(amount)).cast("bigint")).over(window)
    outsized = collect_list(when(F.abs(amount) > MAX_REGULAR_DIVIDEND, amount)).over(
        window
    )
    return [paid.alias("paid"), outsized.alias("outsized")]


def sum_dividends_between(start: Column, end: Column) -> Column:
    """Sum the dividends between the `start` mark (exclusive) and the `end` mark (inclusive)."""
    outsized = F.slice(
        end["outsized"], array_size(start["outsized"]) + 1, array_size(end["outsized"])
    )
    return aggregate(
        outsized,
        from_micros(end["paid"] - start["paid"]),
        lambda acc, amount: acc + amount,
    )


def return_between(start: Column, end: Column) -> Column:
    """Compute the percentage total return between two marks."""
    return total_return_pct(
        start["close"], end["close"], sum_dividends_between(start, end)
    )


def filter_payouts_between(
    schedule: Column | str, start: Column, end: Column, *, include_start: bool = False
) -> Column:
    """Filter a schedule to (start, end], or [start, end] with `include_start`. May be empty but is never null."""
    lower_bound = date_sub(start, 1) if include_start else start
    payouts = F.filter(
        schedule,
        lambda payout: (payout["snap_date"] > lower_bound)
        & (payout["snap_date"] <= end),
    )
    return coalesce(payouts, array())


def count_payouts_through(schedule: str, date: str) -> Column:
    """Count a schedule's payouts on or before a date using binary search. Both arguments are SQL expressions.

    Returns null if either is null.
    """
    candidate = "found + shiftleft(1, step)"
    return expr(
        f"""aggregate(
            sequence(int(ceil(log2(size({schedule})))), 0),
            IF({date} IS NULL, NULL, 0),
            (found, step) -> IF(get({schedule}, {candidate} - 1).snap_date <= {date}, {candidate}, found))"""
    )


def sum_payouts(schedule: Column | str) -> Column:
    """Sum a schedule's amounts to six decimal places."""

    def add_payout(acc: Column, payout: Column) -> Column:
        regular_amount = _regular_amount_or_zero(payout["amount"])
        return array(
            acc[0] + to_micros(regular_amount),
            acc[1] + (payout["amount"] - regular_amount),
        )

    return aggregate(
        schedule,
        expr("array(0D, 0D)"),
        add_payout,
        lambda acc: from_micros(acc[0]) + acc[1],
    )


def _regular_amount_or_zero(amount: Column) -> Column:
    return when(F.abs(amount) <= MAX_REGULAR_DIVIDEND, amount).otherwise(0.0)
