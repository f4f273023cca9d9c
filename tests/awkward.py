"""Generate a small synthetic dataset with a high density of edge cases.

Values are sampled from short lists, so ties, zero divisors and dividends on a period's first day occur frequently.
"""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Iterator, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pacesetter import schemas
from pacesetter.sources.tables import INPUT_SCHEMAS

HOT = "HOT.XQ"
STORED_TICKERS = [
    HOT,
    "AA.XQ",
    "AAA.XQ",
    "AAA.Q",
    "AAA.U.XQ",
    "^IDX",
    "B+.ZX",
    "hot.xq",
    "HOT.XQ ",
    "É😀.Q",
    "É￥.Q",
    "X.1",
    "",
]
UNSTORED = ["NEW.XQ", "NEW 2%41.Q", ".DOT", "_A:B.Q", "[G]*{1}?.Q"]
TICKERS = STORED_TICKERS + UNSTORED

FIRST_DAY = dt.date(2022, 1, 3)
LAST_STORED_DAY = dt.date(2024, 4, 26)
BAD_VALUES = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -4.0]
PRICE_LEVELS = [1.0, 2.0, 2.0, 3.0, 4.0, 4.5, 0.125, 0.165, 2.675, 1.005, 400.0]
AMOUNTS = [0.5, 1.0, 2.0, 0.1, 0.2, 0.004, 0.215, 0.33333]

PAGE_BODIES = [
    '"trailingReturns":{"ytd":{"raw":1},"oneYear":{"raw":VALUE}},"x":{"y":{}}',
    '"trailingReturns": \n {"oneYear":\n{"raw": VALUE, "fmt": "é"}}',
    '"oneYear":{"raw":9},"trailingReturns":{"oneYear":{"raw":VALUE},"z":{}}',
    'trailingReturns😀😀{"oneYear":{"raw":VALUE}}',
]
BROKEN_PAGE_BODIES = [
    "",
    "trailingReturns",
    '"trailingReturns":{"oneYear":{"raw":"0.5"}}',
    '"trailingReturns":{"oneYear":{"raw":null}}',
    '"trailingReturns":{"oneYear":{"raw":true}}',
    '"trailingReturns":{"oneYear":{"raw":0.5},"a":{"b":{"c":1}}}',
    '"trailingReturns":{"oneYear":{"raw":0.5},"a":1},"b":{"c":{}}',
    '"trailingReturns":{"oneYear":{"raw":0.5}',
    '#trailingReturns">x</a>"trailingReturns":{"oneYear":{"raw":0.5}}',
    '"TrailingReturns":{"oneYear":{"raw":0.5}}',
    '"trailingReturns":{"oneyear":{"raw":0.5}}',
]
BAD_DATES = [
    "2023-02-29",
    "2023-1-05",
    "13/1/2023",
    " 2023-01-05",
    "Date",
    "",
    "2023",
    "2023-01-05T00:00",
]
BAD_FIELDS = [
    "",
    "null",
    "#N/A",
    " 1.5",
    "NaN",
    "1d",
    '"1,5"',
    "NULL",
    "1.5.2",
    "-",
    "2.5",
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write the input tables to a directory as Parquet files. Omitted tables are written empty."""
    load_schemas = {"load_prices": schemas.PRICES, "load_dividends": schemas.DIVIDENDS}
    for name, schema in {**INPUT_SCHEMAS, **load_schemas}.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


class EdgeCaseTableGenerator:
    """Generates all input tables from a single random seed."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def tables(self) -> dict[str, list[tuple]]:
        staged_days = [
            None,
            dt.date(1970, 1, 1),
            dt.date(2000, 1, 1),
            dt.date(2000, 1, 2),
            *self.days(4, 20, 5, 3),
        ]
        tables = {
            "prices": self.repeated(self.prices()),
            "dividends": self.repeated(self.dividends()),
            "market_feed": self.repeated(self.feed()),
            "load_prices": [
                (self.ticker(), self.pick(staged_days), *self.bar()) for _ in range(150)
            ],
            "load_dividends": [
                (self.ticker(), self.pick(staged_days), self.value(AMOUNTS))
                for _ in range(80)
            ],
            "baskets": list(self.baskets()),
            "report_log": self.repeated(self.report_log()),
            "quote_pages": list(self.pages()),
            "return_snapshots": self.repeated(self.snapshots()),
            "published_returns": self.repeated(self.published()),
            "csv_files": list(self.files()),
            "lookups": list(self.lookups()),
        }
        for rows in tables.values():
            self.random.shuffle(rows)
        return tables

    def pick(self, choices: Sequence):
        return self.random.choice(choices)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def or_null(self, value):
        return None if self.chance(0.04) else value

    def repeated(self, rows: Iterator[tuple]) -> list[tuple]:
        return [copy for row in rows for copy in [row] * self.pick([1] * 9 + [3])]

    def ticker(self) -> str:
        return HOT if self.chance(1 / 3) else self.pick(TICKERS)

    def value(self, valid_values: Sequence[float]) -> float | None:
        return self.pick(BAD_VALUES if self.chance(0.12) else valid_values)

    def bar(self) -> tuple:
        return (
            *(self.value(PRICE_LEVELS) for _ in range(5)),
            self.pick([0, 100, -5, 2**40, None]),
        )

    def day(self) -> dt.date:
        """Sample a date from the stored range, moving it to a month boundary half of the time."""
        day = FIRST_DAY + dt.timedelta(
            self.random.randrange((LAST_STORED_DAY - FIRST_DAY).days)
        )
        return (
            day
            if self.chance(0.5)
            else day.replace(day=1) - dt.timedelta(self.pick([0, 1]))
        )

    def days(
        self, start_month: int, start_day: int, end_month: int, end_day: int
    ) -> list[dt.date]:
        start = dt.date(2024, start_month, start_day)
        end = dt.date(2024, end_month, end_day)
        return [
            start + dt.timedelta(offset) for offset in range((end - start).days + 1)
        ]

    def prices(self) -> Iterator[tuple]:
        leap_days = [
            dt.date(2023, 2, 28),
            dt.date(2023, 3, 1),
            dt.date(2024, 2, 28),
            dt.date(2024, 2, 29),
        ]
        for ticker in STORED_TICKERS:
            start = self.pick([dt.date.min] * 3 + [dt.date(2023, 8, 1)])
            end = self.pick(
                [LAST_STORED_DAY] * 4 + [dt.date(2024, 2, 10), dt.date(2022, 12, 20)]
            )
            days = (
                [self.day() for _ in range(self.pick([12, 60, 200, 200]))]
                + leap_days
                + self.days(4, 22, 4, 26)
            )
            yield from (
                (ticker, self.or_null(day), *self.bar())
                for day in days
                if start <= day <= end
            )
        yield from ((HOT, self.day(), *self.bar()) for _ in range(600))
        yield from (
            ("FLAT.XQ", self.day(), 3.0, 3.0, 3.0, 3.0, 3.0, 1) for _ in range(150)
        )
        yield "NEW.XQ", None, *self.bar()
        yield "BLANK.XQ", dt.date(2022, 1, 3), 1.0, 1.0, 1.0, 1.0, 1.0, 1
        yield "BLANK.XQ", dt.date(2024, 5, 2), *[None] * 6

    def dividends(self) -> Iterator[tuple]:
        for _ in range(260):
            yield self.ticker(), self.or_null(self.day()), self.value(AMOUNTS)

    def feed(self) -> Iterator[tuple]:
        intervals = [
            dt.timedelta(hours=hours) for hours in (0, 1, 24, 36, 100, 240, 900)
        ]
        intervals += [dt.timedelta(hours=36, microseconds=1), dt.timedelta(seconds=20)]
        for ticker in [*TICKERS, "FLAT.XQ", "UNTRACKED", *[HOT] * 8]:
            # The first fetch timestamp falls in the North American daylight saving time gap.
            fetched_at = dt.datetime(2024, 3, 10, 2, 30)
            while fetched_at < dt.datetime(2024, 8, 5):
                for _ in range(4):
                    day = fetched_at.date() - dt.timedelta(
                        self.pick([0, 0, 1, 1, 2, 7, 8, 30, 366])
                    )
                    yield ticker, day, *self.bar(), self.value(
                        [0.0] * 12 + AMOUNTS
                    ), fetched_at
                fetched_at += self.pick(intervals)

    def baskets(self) -> Iterator[tuple]:
        symbols = [
            "HOT",
            "AA",
            "AAA",
            "AAA.U",
            "^IDX",
            "B+",
            "NEW",
            "FLAT",
            "É😀",
            "X.1",
            "",
            None,
        ]
        descriptions = [None, "", "S&P <500>", "a|b ", '"Core" &amp; 指数', "100%s"]
        ticker_lists = [
            None,
            [],
            [None],
            ["NEW.XQ"],
            ["BLANK.XQ"],
            ["UNKNOWN"],
            [*TICKERS, "FLAT.XQ"],
        ]
        ticker_lists += [
            [self.or_null(self.ticker()) for _ in range(self.random.randint(1, 5))]
            for _ in range(30)
        ]
        ticker_lists += [[f"LINK{i}", f"LINK{i + 1}"] for i in range(12)]
        for basket_id, tickers in zip(
            self.random.sample(range(-5, 70), len(ticker_lists)), ticker_lists
        ):
            entries = range(self.pick([0, 5, 20]))
            mapping = [
                self.or_null((self.pick(symbols), self.pick(descriptions)))
                for _ in entries
            ]
            yield basket_id, tickers, self.or_null(mapping)

    def report_log(self) -> Iterator[tuple]:
        for _ in range(120):
            yield self.random.randrange(-5, 70), self.day().replace(day=1), dt.datetime(
                2024, 4, 1
            )

    def pages(self) -> Iterator[tuple]:
        for fetch_id in range(150):
            ticker = self.ticker()
            url_path = self.pick(
                ["{0}?p={0}"] * 8 + ["{0}", "{0}/holdings?p={0}", "{0}?p={0}\n"]
            ).format(ticker)
            body = self.pick(BROKEN_PAGE_BODIES if self.chance(0.3) else PAGE_BODIES)
            body = body.replace("VALUE", self.pick(["0.1", "0.2", "-1.5E-4", "0", "1"]))
            fetched_at = dt.datetime(
                2024, 4, self.pick([9, 10]), 17, 0, 0, self.pick([0, 500_000])
            )
            yield fetch_id, f"https://quotes.example/{url_path}", fetched_at, self.or_null(
                f"<html>}}}}{body}</html>"
            )

    def snapshots(self) -> Iterator[tuple]:
        days = [
            dt.datetime(2024, month, day)
            for month in (1, 2, 3, 4)
            for day in (1, 10, 29)
        ]
        for _ in range(700):
            timestamp = self.pick(days) + dt.timedelta(
                hours=self.pick([0, 2, 3]), seconds=self.pick([0, 0.25, 59, 60])
            )
            yield self.ticker(), timestamp, self.value([0.1, 0.1, 0.2, 0.00005])

    def published(self) -> Iterator[tuple]:
        for _ in range(600):
            yield self.ticker(), self.or_null(self.day().replace(day=1)), self.value(
                [10.0, 20.0, 0.05, -50.0, 100.25]
            )

    def files(self) -> Iterator[tuple]:
        for ticker in [HOT, "AA.XQ", "AAA.XQ", "^IDX", "B+.ZX", "HOT.XQ ", *UNSTORED]:
            yield f"history/{ticker}{self.pick(['.csv', '.CSV'])}", self.csv(
                6, self.pick([8, 150])
            )
            yield f"history/{ticker}{self.pick(['.DIV.csv', '.div.CSV'])}", self.csv(
                1, 20
            )
            yield f"published/{ticker}.csv", self.csv(1, 25, "%Y-%m")
        yield "history/AA.XQ.Csv", self.csv(6, 10)
        yield "history/ALONE.DIV.csv", self.csv(1, 5)
        yield "history/EMPTY.csv", ""
        yield "published/P.DIV.csv", self.csv(1, 5, "%Y-%m")
        invalid_paths = [
            "history/old/AA.XQ.csv",
            "history/AA.XQ.csv.bak",
            "History/AA.XQ.csv",
            "AA.XQ.csv",
            "history/a.gz",
        ]
        for path in invalid_paths:
            yield path, self.csv(6, 5)
        yield "history/year=2023/B.csv", "Date\n2023-01-02,1,1,1,1,1,1"
        yield "published/v=1/notes.txt", "notes"

    def csv(
        self, num_value_columns: int, num_rows: int, date_format: str | None = None
    ) -> str:
        date_format = date_format or self.pick(
            ["%Y-%m-%d", "%Y/%m/%d", "%-m/%-d/%Y", "%m/%d/%Y"]
        )
        quoted = self.chance(0.25)

        def generate_line() -> str:
            fields = [
                (
                    self.pick(BAD_DATES)
                    if self.chance(0.06)
                    else self.day().strftime(date_format)
                )
            ]
            fields += [
                str(self.pick([0, -2, *([70] if i == 5 else PRICE_LEVELS)]))
                for i in range(num_value_columns)
            ]
            fields[1:] = [
                self.pick(BAD_FIELDS) if self.chance(0.05) else field
                for field in fields[1:]
            ]
            fields = self.pick(
                [fields] * 30
                + [fields[:-1], [*fields, ""], [*fields, "1"], [" "], ["#"], []]
            )
            return ",".join(
                f'"{field}"' if quoted and '"' not in field else field
                for field in fields
            )

        header = self.pick(["Date,Value", "﻿Date,Value", "", generate_line()])
        return self.pick(["\n", "\r\n"]).join(
            [
                header,
                *(generate_line() for _ in range(num_rows)),
                *self.pick([[], [""]]),
            ]
        )

    def lookups(self) -> Iterator[tuple]:
        for request_id in range(500):
            start = self.day() - dt.timedelta(self.pick([0, 0, 100]))
            end = self.pick([start, self.day(), self.day(), start + dt.timedelta(400)])
            if self.chance(1 / 3):
                yield request_id, HOT, dt.date(2022, 6, 30), dt.date(2023, 7, 1)
            else:
                yield request_id, self.or_null(self.ticker()), self.or_null(
                    start
                ), self.or_null(end)
