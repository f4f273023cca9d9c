"""One-year return calculation methods and their accuracy against issuer-published returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pacesetter.models.published import predict_published
from pacesetter.operators import study
from pacesetter.sources.tables import read_table, read_tables


def return_method_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-year returns per fund and month using nine methods: three start conventions by three price bases."""
    return study.compute_returns_by_method(*_read_history(spark, data_dir))


def return_same_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns from the first trading day of the same month a year earlier, a span of about 13 months."""
    return study.compute_returns_by_method(
        *_read_history(spark, data_dir), ["same_first_last"]
    ).drop("convention")


def return_same_last_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns from the last trading day of the same month a year earlier."""
    return study.compute_returns_by_method(
        *_read_history(spark, data_dir), ["same_last_last"]
    ).drop("convention")


def return_next_first_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns from the first trading day after the same month a year earlier."""
    return study.compute_returns_by_method(
        *_read_history(spark, data_dir), ["next_first_last"]
    ).drop("convention")


def return_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signed errors of the three start conventions for each published return and price basis."""
    return study.pivot_errors_by_convention(_compute_errors(spark, data_dir))


def best_return_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the nine methods by total absolute error against the published returns."""
    return study.rank_methods(_compute_errors(spark, data_dir))


def reinvested_return_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published returns with two dividend treatments: deducted from the start price, and reinvested."""
    return study.compare_dividend_treatments(
        *_read_history(spark, data_dir), _read_published_returns(spark, data_dir)
    ).drop("price_pct")


def published_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict issuer-published returns for the latest three months, alongside the actual values."""
    return predict_published(
        *_read_history(spark, data_dir), _read_published_returns(spark, data_dir)
    )


def _read_history(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "prices", "dividends")


def _read_published_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "published_returns")


def _compute_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return study.compute_method_errors(
        return_method_grid(spark, data_dir), _read_published_returns(spark, data_dir)
    )
