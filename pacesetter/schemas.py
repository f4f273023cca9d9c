"""Explicit schemas for all input and stored tables. Schemas are never inferred from files."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
DOUBLE = DoubleType()
LONG = LongType()
BOOLEAN = BooleanType()


def columns(*base_schemas: StructType, **extra_columns: DataType) -> StructType:
    """Build a schema of nullable columns from the fields of `base_schemas`, followed by `extra_columns`."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in extra_columns.items()]
    )


# Prices and dividends share this key. Uniqueness is not enforced, so stored rows may have duplicate keys.
DAY_KEY = ["ticker", "snap_date"]
REPORT_KEY = ["basket_id", "report_month"]
PRICE_COLUMNS = ["open", "high", "low", "close", "close_adj"]

# Inputs.
PRICES = columns(
    ticker=TEXT, snap_date=DATE, **dict.fromkeys(PRICE_COLUMNS, DOUBLE), volume=LONG
)
DIVIDENDS = columns(ticker=TEXT, snap_date=DATE, amount=DOUBLE)
MARKET_FEED = columns(PRICES, dividend=DOUBLE, fetched_at=TIME)
BASKETS = columns(
    basket_id=LONG,
    tickers=ArrayType(TEXT),
    mapping=ArrayType(columns(symbol=TEXT, description=TEXT)),
)
QUOTE_PAGES = columns(fetch_id=LONG, url=TEXT, fetched_at=TIME, html=TEXT)
RETURN_SNAPSHOTS = columns(ticker=TEXT, pulled_at=TIME, return_frac=DOUBLE)
PUBLISHED_RETURNS = columns(ticker=TEXT, month=DATE, published_pct=DOUBLE)
REPORT_LOG = columns(basket_id=LONG, report_month=DATE, sent_at=TIME)
CSV_FILES = columns(path=TEXT, content=TEXT)
LOOKUPS = columns(request_id=LONG, ticker=TEXT, start_date=DATE, end_date=DATE)

# Staging. Rows with a null `fetched_at` are treated as the oldest.
STAGED_PRICES = columns(PRICES, fetched_at=TIME)
STAGED_DIVIDENDS = columns(DIVIDENDS, fetched_at=TIME)

# Outputs persisted by jobs and streams.
LAST_DATES = columns(ticker=TEXT, last_date=DATE)
READ_STARTS = columns(ticker=TEXT, read_from=DATE)
BASKET_WATERMARKS = columns(basket_id=LONG, watermark=DATE)
LANDED_FILES = columns(path=TEXT, bytes=LONG, modified_ms=LONG)
CLOSES = columns(ticker=TEXT, snap_date=DATE, close=DOUBLE)
REJECTED_LINES = columns(path=TEXT, line_number=LONG, reason=TEXT, line=TEXT)
COMPACTED_KEYS = columns(ticker=TEXT, snap_date=DATE, source_rows=LONG)
UNIT_SPLITS = columns(
    ticker=TEXT, split_date=DATE, factor=DOUBLE, observed_ratio=DOUBLE, evidence=TEXT
)
MONTHLY_RETURNS = columns(
    ticker=TEXT,
    report_month=DATE,
    start_date=DATE,
    end_date=DATE,
    start_close=DOUBLE,
    end_close=DOUBLE,
    dividends=DOUBLE,
    return_pct=DOUBLE,
)
MONTHLY_REPORTS = columns(
    basket_id=LONG,
    report_month=DATE,
    leader=TEXT,
    return_pct=DOUBLE,
    subject=TEXT,
    heading=TEXT,
    listed=LONG,
    body=TEXT,
)
REFRESH_OUTCOMES = columns(
    basket_id=LONG,
    watermark_before=DATE,
    watermark_after=DATE,
    report_month=DATE,
    leader=TEXT,
    return_pct=DOUBLE,
    subject=TEXT,
)
PAGE_RETURNS = columns(fetch_id=LONG, ticker=TEXT, fetched_at=TIME, return_frac=DOUBLE)
UNREADABLE_PAGES = columns(fetch_id=LONG, ticker=TEXT, fetched_at=TIME, url=TEXT)
PAGE_REPORTS = columns(
    basket_id=LONG,
    leader=TEXT,
    return_frac=DOUBLE,
    subject=TEXT,
    ranking=TEXT,
    body=TEXT,
)
CHANGE_REPORTS = columns(PAGE_REPORTS, pulled_at=TIME)
PULL_COMPARISONS = columns(
    ticker=TEXT,
    current_frac=DOUBLE,
    logged_frac=DOUBLE,
    logged_at=TIME,
    changed=BOOLEAN,
)
SNAPSHOT_CHANGES = columns(RETURN_SNAPSHOTS, previous_frac=DOUBLE)
PAGE_LEADERS = columns(
    basket_id=LONG,
    leader=TEXT,
    return_frac=DOUBLE,
    fetched_at=TIME,
    quoted_tickers=LONG,
)
MONTH_CLOSINGS = columns(
    basket_id=LONG, report_month=DATE, fired_at=TIME, leader=TEXT, return_pct=DOUBLE
)
DAY_VERSIONS = columns(
    ticker=TEXT, snap_date=DATE, fetched_at=TIME, close=DOUBLE, dividend=DOUBLE
)
MONTHLY_BARS = columns(
    ticker=TEXT,
    month=DATE,
    trading_days=LONG,
    first_date=DATE,
    last_date=DATE,
    first_close=DOUBLE,
    last_close=DOUBLE,
    dividends=DOUBLE,
)
FETCH_SESSIONS = columns(
    ticker=TEXT, first_fetch=TIME, last_fetch=TIME, feed_rows=LONG, newest_bar=DATE
)
