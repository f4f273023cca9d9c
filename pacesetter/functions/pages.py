"""URL helpers and parsing for the quote provider's fund pages."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    lit,
    nullif,
    regexp_extract,
    size,
    transform,
    when,
)

QUOTE_SITE = "https://quotes.example/"

# Key of the returns in a page's embedded script. It is followed by a quote, a colon and the JSON object.
RETURNS_MARKER = "trailingReturns"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def build_page_url(ticker: Column | str) -> Column:
    """Build a fund page URL, with the ticker in both the path and the query string."""
    return concat(lit(QUOTE_SITE), ticker, lit("?p="), ticker)


def extract_ticker(url: Column | str) -> Column:
    """Extract the ticker from a fund page URL, or return null for any other URL."""
    pattern = rf"(?s)\A{re.escape(QUOTE_SITE)}(.+)\?p=\1\z"
    return nullif(regexp_extract(url, pattern, 1), lit(""))


def parse_quoted_return(html: Column | str) -> Column:
    """Parse a page's quoted one-year return as a fraction, or return null if parsing fails.

    The JSON object extends from the first marker to the next `}}`. Spark's JSON parser stops after the first value
    and returns partial results on error, so the text is wrapped in an envelope with a trailing sentinel field that
    is only parsed if the entire payload is valid.
    """
    json_text = regexp_extract(html, rf"(?s){RETURNS_MARKER}(?:..(.*?\}}\}}))?", 1)
    envelope = from_json(
        concat(lit('{"returns":['), json_text, lit('],"complete":true}')),
        "returns ARRAY<STRUCT<oneYear: STRUCT<raw: DOUBLE>>>, complete BOOLEAN",
        _STRICT_JSON,
    )
    # Bind the envelope to a lambda variable so it is parsed once, even if this expression is inlined into a filter.
    return transform(array(envelope), _extract_one_year_return)[0]


def _extract_one_year_return(envelope: Column) -> Column:
    returns = envelope["returns"]
    return when(
        envelope["complete"] & (size(returns) == 1), returns[0]["oneYear"]["raw"]
    )
