"""Render the subject and HTML body of leader reports, one row per basket and report.

The rendering functions expect entries (see `ranking`) derived from `build_universe`, which supplies the descriptions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    expr,
    format_string,
    isnotnull,
    lag,
    lit,
    stack,
    transform,
    when,
)

from pacesetter import schemas
from pacesetter.functions.dates import month_start, month_range
from pacesetter.functions.numbers import round_scaled
from pacesetter.functions.text import (
    render_html_table,
    format_decimal,
    text_or_empty,
    two_decimals,
)
from pacesetter.functions.tickers import extract_symbol
from pacesetter.operators.ranking import REPORTED_DECIMALS, leading
from pacesetter.schemas import REPORT_KEY

# Report templates and table labels. Recipients and their mail filters depend on this exact wording.
SUBJECT = "%s has the highest returns"
HEADING = "<h3>Today's leader is %s at %s.</h3>"
SUMMARY = "<br />Summary:<br />"
SYMBOL_LABEL = "Symbol"
RETURN_LABEL = "YTD"
DESCRIPTION_LABEL = "Desc"


def monthly_reports(
    entries_df: DataFrame, key_cols: Sequence[str] = REPORT_KEY
) -> DataFrame:
    """Build reports from computed returns, in percent to two decimals. `listed` counts the tickers in the table."""
    reports = _build_reports(
        entries_df,
        key_cols,
        "return_pct",
        lambda value: round_scaled(value, REPORTED_DECIMALS),
    )
    return reports.selectExpr(
        *key_cols,
        "leader",
        "return_pct",
        "subject",
        "heading",
        "bigint(size(standings)) AS listed",
        "body",
    )


def build_quote_reports(entries_df: DataFrame) -> DataFrame:
    """Build reports from quoted returns, displayed as is. `ranking` lists the table's tickers in order."""
    reports = _build_reports(
        entries_df, ["basket_id"], "return_frac", lambda value: value
    )
    return reports.withColumn(
        "ranking", array_join("standings.ticker", ",")
    ).selectExpr(*schemas.PAGE_REPORTS.names)


def build_summary_rows(leaderboard: DataFrame) -> DataFrame:
    """Transpose each leaderboard into one row each for symbols, returns and descriptions, with `cells` in rank order.

    Baskets vary in size, so the cells are joined into a delimited string instead of separate columns.
    """
    cells = {
        SYMBOL_LABEL: col("standings.symbol"),
        RETURN_LABEL: transform("standings.rounded_pct", two_decimals),
        DESCRIPTION_LABEL: transform("standings.description", text_or_empty),
    }
    stack_args = [
        arg
        for label, values in cells.items()
        for arg in (lit(label), array_join(values, "|"))
    ]
    return (
        leaderboard.groupBy(REPORT_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, symbol, rounded_pct, description))) AS standings"
            )
        )
        .select("*", stack(lit(len(cells)), *stack_args).alias("field", "cells"))
        .selectExpr(*REPORT_KEY, "field", "bigint(size(standings)) AS width", "cells")
    )


def audit_report_log(report_log: DataFrame) -> DataFrame:
    """Find months in each basket's logged date range with a missing (`lost`) or duplicate (`repeated`) report.

    `sendings` is the number of sends. Log rows with the same `sent_at` count as a single send.
    """
    previous_month = lag("logged").over(
        Window.partitionBy("basket_id").orderBy("logged")
    )
    return (
        report_log.groupBy("basket_id", month_start("report_month").alias("logged"))
        .agg(expr("count(DISTINCT sent_at) AS sendings"))
        .withColumn("logged_before", coalesce(previous_month, add_months("logged", -1)))
        .withColumn("report_month", explode(month_range("logged_before", "logged")))
        .selectExpr(*REPORT_KEY, "IF(report_month = logged, sendings, 0) AS sendings")
        .filter("sendings <> 1")
        .withColumn("problem", expr("IF(sendings = 0, 'lost', 'repeated')"))
    )


def _build_reports(
    entries_df: DataFrame,
    key_cols: Sequence[str],
    score_col: str,
    to_display: Callable[[Column], Column],
) -> DataFrame:
    """Select the leader and collect the standings in one aggregation. Text columns are null if no entry has a score."""
    entry_sql = (
        "struct(-shown AS descending, ordinal, ticker, symbol, shown, description)"
    )
    html_table = render_html_table(
        "standings",
        header=lambda entry: entry["symbol"],
        rows={
            RETURN_LABEL: lambda entry: format_decimal(entry["shown"]),
            DESCRIPTION_LABEL: lambda entry: entry["description"],
        },
    )
    symbol = extract_symbol("leader")
    has_leader = isnotnull("leader")
    return (
        entries_df.withColumn("shown", to_display(col(score_col)))
        .groupBy(*key_cols)
        .agg(
            leading(score_col).alias("best"),
            expr(
                f"sort_array(collect_list({entry_sql}) FILTER (WHERE described AND shown IS NOT NULL)) AS standings"
            ),
        )
        .selectExpr(*key_cols, "best.*", "standings")
        .withColumn("subject", when(has_leader, format_string(SUBJECT, symbol)))
        .withColumn(
            "heading",
            when(
                has_leader,
                format_string(
                    HEADING, symbol, format_decimal(to_display(col(score_col)))
                ),
            ),
        )
        .withColumn("body", concat("heading", lit(SUMMARY), html_table))
    )
