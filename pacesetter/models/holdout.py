"""Time-based train/test split, so that models are evaluated on unseen months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

HELD_OUT_MONTHS = 3


def split_by_month(
    examples: DataFrame, month_col: str, test_months: int = HELD_OUT_MONTHS
) -> tuple[DataFrame, DataFrame]:
    """Split examples into (train, test), holding out the latest `test_months` months present in the data."""
    latest_months = [
        row[0]
        for row in examples.select(month_col)
        .distinct()
        .orderBy(desc(month_col))
        .take(test_months)
    ]
    is_held_out = col(month_col).isin(latest_months)
    return examples.filter(~is_held_out), examples.filter(is_held_out)
