"""Report formatting for numbers, check results and HTML tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    concat,
    expr,
    lit,
    replace,
    transform,
    when,
)

CellFormatter = Callable[[Column], Column]

# Replace the ampersand first to avoid double-escaping the other entities.
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}
_DECIMAL_FORMAT = "0.0" + "#" * 29


def format_decimal(value: Column) -> Column:
    """Format a number with as many decimals as needed (at least one) and no scientific notation: 25.0, 5.1, 0.0005."""
    return call_function("format_number", value, lit(_DECIMAL_FORMAT))


def two_decimals(value: Column) -> Column:
    """Format a number with exactly two decimals and no thousands separator."""
    return call_function("format_number", value, lit("0.00"))


def text_or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def true_condition_names(conditions: Mapping[str, str]) -> Column:
    """Return an array of the names of the SQL conditions that evaluate to true."""
    return array_compact(
        array(*(when(expr(condition), name) for name, condition in conditions.items()))
    )


def escape_html(text: Column) -> Column:
    """Escape text for use as HTML element content."""
    for character, entity in _HTML_ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_html_table(
    items: Column | str, header: CellFormatter, rows: Mapping[str, CellFormatter]
) -> Column:
    """Render an HTML table with one column per array element, a header row, and a labelled row per entry in `rows`."""

    def render_row(label: str, tag: str, formatter: CellFormatter) -> Column:
        opening = lit(f"<{tag}>")
        closing = lit(f"</{tag}>")
        cells = transform(
            items,
            lambda item: concat(
                opening, escape_html(text_or_empty(formatter(item))), closing
            ),
        )
        return concat(lit(f"<tr><th>{label}</th>"), array_join(cells, ""), lit("</tr>"))

    return concat(
        lit('<table border="1"><thead>'),
        render_row("", "th", header),
        lit("</thead><tbody>"),
        *(render_row(label, "td", formatter) for label, formatter in rows.items()),
        lit("</tbody></table>"),
    )
