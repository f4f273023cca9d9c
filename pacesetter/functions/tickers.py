"""Helpers for splitting a ticker into its symbol and optional exchange suffix, such as `.XQ`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, regexp_replace

_EXCHANGE_SUFFIX = r"[.][A-Za-z]+\z"


def extract_symbol(ticker: Column | str) -> Column:
    """Strip the exchange suffix from a ticker. Symbols are not unique across tickers, so use them only for display."""
    return regexp_replace(ticker, _EXCHANGE_SUFFIX, "")


def extract_exchange(ticker: Column | str) -> Column:
    """Return the ticker's exchange suffix, or an empty string if it has none."""
    return regexp_extract(ticker, _EXCHANGE_SUFFIX, 0)
