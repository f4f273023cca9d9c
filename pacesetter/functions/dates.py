"""Date arithmetic that is independent of the session time zone. Months are represented by their first day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    col,
    expr,
    lit,
    month,
    sequence,
    transform,
    trunc,
    when,
    year,
)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_number(date: Column | str) -> Column:
    """Return a sequential month index, where consecutive months differ by one."""
    return year(date) * 12 + month(date)


def month_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of months from `start` (exclusive) to `end` (inclusive), or null if the range is empty.

    Avoids a `sequence` of dates, which steps through local midnights and drops a month when DST skips one.
    """
    num_months = month_number(end) - month_number(start)
    offsets = when(num_months > 0, sequence(lit(1), num_months))
    return transform(offsets, lambda offset: add_months(month_start(start), offset))


def ntz_to_date(col_name: str) -> Column:
    """Cast a TIMESTAMP_NTZ column to a date."""
    return col(col_name).cast("date")


def epoch_seconds(col_name: str) -> Column:
    """Convert a TIMESTAMP_NTZ column to exact seconds since the Unix epoch, with no time zone or DST adjustment."""
    return expr(f"CAST({col_name} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6))")


def timestamp_ntz_literal(timestamp: dt.datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. Plain `lit` would interpret the value in the local time zone."""
    return lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")
