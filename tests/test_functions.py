import json
import random

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit

from pacesetter.functions import pages, text, tickers
from pacesetter.functions.dates import epoch_seconds, month_range
from pacesetter.functions.numbers import round_cents, round_scaled
from pacesetter.session import session_settings
from tests.awkward import BROKEN_PAGE_BODIES, PAGE_BODIES
from tests.comparing import collect_rows
from tests.samples import INF, NAN, day, make_df


def evaluate(expression: Column, data_type: str, values: list) -> list:
    """Evaluate `expression` on a column `x` holding `values` and return the results in input order."""
    df = make_df(f"place INT, x {data_type}", list(enumerate(values))).select(
        "place", expression
    )
    return [result for _, result in sorted(collect_rows(df))]


def test_round_cents_matches_python_round():
    rng = random.Random(0)
    values = [thousandths / 1000 for thousandths in range(-20_000, 20_000)]
    values += [rng.uniform(-1, 1) * 10 ** rng.randint(-8, 20) for _ in range(10_000)]
    values += [
        rng.randrange(10 ** rng.randint(1, 16)) / 100 + 0.005 for _ in range(10_000)
    ]
    values += [-0.0, -0.004, 1e308, 5e-324, NAN, INF, -INF]
    rounded = evaluate(round_cents("x"), "DOUBLE", [*values, None])
    assert list(map(repr, rounded)) == [
        *(repr(round(value, 2) + 0.0) for value in values),
        "None",
    ]


def test_round_scaled_matches_numpy_without_negative_zero():
    values = np.arange(-5_000, 5_000) / 1000
    rounded = evaluate(round_scaled(col("x"), 2), "DOUBLE", values.tolist())
    assert list(map(repr, rounded)) == list(map(repr, (values.round(2) + 0.0).tolist()))


def test_numbers_are_formatted_without_exponent_or_thousands_separator():
    values = [25.0, 5.1, -11.86, 0.0, 12345678.9]
    assert evaluate(text.format_decimal(col("x")), "DOUBLE", [*values, -0.00015]) == (
        "25.0 5.1 -11.86 0.0 12345678.9 -0.00015".split()
    )
    assert (
        evaluate(text.two_decimals(col("x")), "DOUBLE", values)
        == "25.00 5.10 -11.86 0.00 12345678.90".split()
    )


def test_only_trailing_alphabetic_suffix_is_parsed_as_exchange():
    expected = {
        "AAA.XQ": ["AAA", ".XQ"],
        "VOD.l": ["VOD", ".l"],
        "AAA.U.XQ": ["AAA.U", ".XQ"],
        "SPY": ["SPY", ""],
        "X.1": ["X.1", ""],
        "A.XQ\n": ["A.XQ\n", ""],
    }
    symbol_and_exchange = array(
        tickers.extract_symbol("x"), tickers.extract_exchange("x")
    )
    assert evaluate(symbol_and_exchange, "STRING", list(expected)) == list(
        expected.values()
    )


def test_ticker_round_trips_through_page_url():
    ticker_names = ["A.XQ", "^B+", "a b%41", "A?p=A", "A/B"]
    assert (
        evaluate(
            pages.extract_ticker(pages.build_page_url("x")), "STRING", ticker_names
        )
        == ticker_names
    )
    invalid_urls = [
        "https://quotes.example/?p=",
        "https://quotes.example/A?p=B",
        "https://quotesXexample/A?p=A",
    ]
    assert evaluate(pages.extract_ticker("x"), "STRING", invalid_urls) == [None] * 3


def parse_page_return(html: str) -> float | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    body, closing, _ = html.partition("trailingReturns")[2][2:].partition("}}")
    try:
        value = json.loads(
            body + closing if closing else "", parse_constant=reject_constant
        )["oneYear"]["raw"]
    except (ValueError, LookupError, TypeError):
        return None
    return float(value) if type(value) in (int, float) else None


def test_page_parsing_matches_strict_json_parser():
    # Synthetic pages, most of them deliberately corrupted at one random position.
    rng = random.Random(0)
    literals = [
        "0.1213",
        "-1.5E-4",
        "7",
        "01",
        "+1",
        ".5",
        "1.",
        "NaN",
        '"NaN"',
        '""',
        "[1]",
        "1,",
        '1,"raw":2',
    ]
    base_pages = [
        body.replace("VALUE", literal) for body in PAGE_BODIES for literal in literals
    ] + BROKEN_PAGE_BODIES
    base_pages += [
        "trailingReturns':{'oneYear':{'raw':1}}",
        'trailingReturns":{"oneYear":{"raw":1},"a":1},{"b":{}}',
    ]
    corrupted_pages = []
    for page in rng.choices(
        base_pages[:3] + base_pages[13:16] + base_pages[26:29], k=3_000
    ):
        pos = rng.randrange(len(page))
        corrupted_pages.append(
            page[:pos]
            + rng.choice(["", *'{}[]",:\\ \n\t0e-/'])
            + page[pos + rng.randint(0, 1) :]
        )
    all_pages = base_pages + corrupted_pages
    actual = dict(
        zip(all_pages, evaluate(pages.parse_quoted_return("x"), "STRING", all_pages))
    )
    assert actual == {html: parse_page_return(html) for html in all_pages}


def test_epoch_seconds_is_unaffected_by_dst_transition():
    timestamps = [
        "2024-03-09 23:30:00",
        "2024-03-10 00:30:00",
        "2024-03-10 01:30:00.000001",
    ]
    first, second, third = evaluate(epoch_seconds("x"), "TIMESTAMP_NTZ", timestamps)
    assert (str(second - first), str(third - second)) == ("3600.000000", "3600.000001")


def test_month_range_includes_month_starting_in_dst_gap(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Asuncion"}):
        actual = evaluate(
            month_range("x", lit(day("2023-11-01"))),
            "DATE",
            ["2023-09-30", "2023-11-01", None],
        )
    assert actual == [[day("2023-10-01"), day("2023-11-01")], None, None]
