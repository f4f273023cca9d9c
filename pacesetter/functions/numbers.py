"""Finiteness checks, Python- and NumPy-style rounding, and fixed-point amounts for order-independent sums."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, rint, when

MICROS_PER_UNIT = 1e6

# At or above this magnitude, adjacent doubles are more than a cent apart, so rounding to cents is a no-op.
_CENT_PRECISION_LIMIT = 2**46


def is_finite(col_name: str) -> Column:
    """Check that a column is neither NaN nor infinite. Uses a range check to allow Parquet predicate pushdown."""
    return expr(
        f"{col_name} >= -{sys.float_info.max}D AND {col_name} <= {sys.float_info.max}D"
    )


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col_name), col(col_name))


def round_cents(col_name: str) -> Column:
    """Round a column's exact binary value to two decimals, half to even, matching Python's `round`.

    Used for stored prices: 0.165 rounds to 0.17 and 2.675 to 2.67. Spark's `round` and `bround` use the decimal
    string representation and give different results.

    Floating-point error from multiplying by 100 only matters when the product is an exact tie. The sign of that
    error breaks the tie, and is computed exactly by splitting the value into a float and a remainder.
    """
    cents = f"({col_name} * 100D)"
    high_part = f"double(float({col_name}))"
    error = f"({high_part} * 100D - {cents}) + ({col_name} - {high_part}) * 100D"
    return expr(
        f"""CASE WHEN abs({col_name}) >= {_CENT_PRECISION_LIMIT}D THEN {col_name}
                 WHEN abs({cents} - rint({cents})) = 0.5D THEN rint({cents} + signum({error}) / 2D) / 100D + 0D
                 ELSE rint({cents}) / 100D + 0D END"""
    )


def round_scaled(value: Column, decimals: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy's `round`. Used for reported values.

    Adding zero normalizes -0.0 to 0.0.
    """
    scale = 10.0**decimals
    return rint(value * scale) / scale + 0.0


def to_micros(amount: Column) -> Column:
    """Convert an amount to whole micros (millionths), which sum exactly in any order up to nine billion units."""
    return rint(amount * MICROS_PER_UNIT)


def from_micros(micros: Column) -> Column:
    """Convert micros back to currency units."""
    return micros / MICROS_PER_UNIT
