"""Queries for monthly basket leaders, rankings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacesetter.models.retention import predict_retention
from pacesetter.operators import ranking, reports, returns
from pacesetter.operators.baskets import members, build_universe
from pacesetter.schemas import REPORT_KEY
from pacesetter.sources.tables import read_table, read_tables
from pacesetter.storage.store import Store

LOOKBACKS = (1, 3, 6, 12)


def basket_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fund with the highest 12-month total return for each basket and month."""
    baskets, prices, dividends = _read_inputs(spark, data_dir)
    return ranking.leaders(
        ranking.entries(
            members(baskets), returns.compute_trailing_returns(prices, dividends)
        )
    )


def attach_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join unrounded returns to each basket's symbols and descriptions, dropping funds it doesn't describe."""
    described = _build_ranking_entries(spark, data_dir).filter("described")
    return described.select(
        *REPORT_KEY, "ticker", "symbol", "description", "return_pct"
    )


def leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank funds that have a description by rounded 12-month return within each basket and month."""
    return ranking.build_leaderboard(_build_ranking_entries(spark, data_dir))


def summary_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each leaderboard to the report layout: funds as columns, and symbols, returns and descriptions as rows."""
    return reports.build_summary_rows(leaderboard(spark, data_dir))


def leader_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report subject and HTML body for each basket and month, as written to the reports table."""
    rendered = reports.monthly_reports(_build_ranking_entries(spark, data_dir))
    written = Store.in_scratch(spark).monthly_reports.append(rendered)
    return written.drop("leader", "return_pct")


def report_log_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or duplicate reports in the log. Catch-up only covers months after the last logged report."""
    return reports.audit_report_log(read_table(spark, data_dir, "report_log"))


def leader_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each basket's leader changes and the length of each leader's streak in months."""
    return ranking.find_leader_streaks(basket_leader(spark, data_dir))


def leader_forward_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each leader's one-month forward return with that of its basket."""
    baskets, prices, dividends = _read_inputs(spark, data_dir)
    return ranking.compute_leader_outcomes(
        members(baskets), returns.compute_returns_with_outcome(prices, dividends)
    )


def rotation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly rotation into each basket's leader against buying and holding all its funds."""
    baskets, prices, dividends = _read_inputs(spark, data_dir)
    return ranking.backtest(
        members(baskets), returns.compute_returns_with_outcome(prices, dividends)
    )


def lookback_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each basket's leader over 1, 3, 6 and 12 months to show sensitivity to the lookback period."""
    baskets, prices, dividends = _read_inputs(spark, data_dir)
    lookback_returns = returns.compute_lookback_returns(prices, dividends, LOOKBACKS)
    return ranking.find_lookback_leaders(
        ranking.entries(members(baskets), lookback_returns)
    )


def leader_retention_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each leader's predicted retention probability and actual outcome for the latest three months."""
    return predict_retention(*_read_inputs(spark, data_dir))


def _read_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "baskets", "prices", "dividends")


def _build_ranking_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    baskets, prices, dividends = _read_inputs(spark, data_dir)
    return ranking.entries(
        build_universe(baskets), returns.compute_trailing_returns(prices, dividends)
    )
