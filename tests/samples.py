"""Helpers for building small test DataFrames. Dates and timestamps are passed as ISO strings."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pacesetter import schemas
from pacesetter.operators import skew
from pacesetter.plans import loading
from pacesetter.session import session_settings

NAN, INF = float("nan"), float("inf")

day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


@contextmanager
def treated_as_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-input code paths: disable automatic broadcast joins and lower the size and skew thresholds."""
    with (
        patch.object(skew, "ROWS_PER_SALT", 3),
        patch.object(loading, "MAX_BROADCAST_ROWS", 50),
        patch.object(loading, "MAX_PUSHED_TICKERS", 1),
        session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        yield


def make_df(schema: StructType | str, rows: Sequence[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    parsers = [
        {schemas.DATE: day, schemas.TIME: parse_timestamp}.get(field.dataType)
        for field in schema
    ]
    records = [
        {
            name: parse(value) if parse and isinstance(value, str) else value
            for name, parse, value in zip(schema.names, parsers, row, strict=True)
        }
        for row in rows
    ]
    return SparkSession.active().createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def prices(*rows: tuple) -> DataFrame:
    """Build a prices DataFrame from (ticker, date, close) tuples, setting all five price columns to the close."""
    return make_df(
        schemas.PRICES,
        [(ticker, date, *[close] * 5, 100) for ticker, date, close in rows],
    )


def dividends(*rows: tuple) -> DataFrame:
    """Build a dividends DataFrame from (ticker, date, amount) tuples."""
    return make_df(schemas.DIVIDENDS, rows)


def feed(*bars: tuple) -> DataFrame:
    """Build a market feed DataFrame from (ticker, date, close, dividend, fetch time) tuples."""
    rows = [
        (ticker, date, *[close] * 5, 100, dividend, fetched_at)
        for ticker, date, close, dividend, fetched_at in bars
    ]
    return make_df(schemas.MARKET_FEED, rows)


def baskets(*ticker_lists: Sequence[str]) -> DataFrame:
    """Build a baskets DataFrame with IDs starting at 1 and a description for every symbol."""
    symbol_lists = [
        [ticker.partition(".")[0] for ticker in tickers] for tickers in ticker_lists
    ]
    mappings = [
        [(symbol, f"Fund {symbol}") for symbol in symbols] for symbols in symbol_lists
    ]
    return make_df(
        schemas.BASKETS,
        [
            (basket_id, *basket)
            for basket_id, basket in enumerate(zip(ticker_lists, mappings), 1)
        ],
    )


def pages(*quotes: tuple) -> DataFrame:
    """Build a DataFrame of synthetic quote pages from (ticker, fetch time, return as JSON text) tuples."""
    template = '<script>{{"trailingReturns":{{"ytd":{{"raw":0.18}},"oneYear":{{"raw":{}}}}}}}</script>'
    rows = [
        (
            fetch_id,
            f"https://quotes.example/{ticker}?p={ticker}",
            fetched_at,
            template.format(value),
        )
        for fetch_id, (ticker, fetched_at, value) in enumerate(quotes)
    ]
    return make_df(schemas.QUOTE_PAGES, rows)


def snapshots(*rows: tuple) -> DataFrame:
    """Build a DataFrame of return snapshots from (ticker, snapshot time, return) tuples."""
    return make_df(schemas.RETURN_SNAPSHOTS, rows)
