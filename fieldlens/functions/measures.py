"""Arithmetic on measures, with defined results for empty groups and invalid values."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return or_zero(F.sum(value))


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return total(when(condition, col(column)))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return when(denominator > 0, numerator / denominator)


def trend_direction(recent: Column, prior: Column) -> Column:
    """Label the change from ``prior`` to ``recent`` as ``down``, ``flat`` or ``up``."""
    return when(recent < prior, "down").when(recent > prior, "up").otherwise("flat")


def null_outside(value: Column, low: Any, high: Any) -> Column:
    """Replace out-of-range values with null."""
    return when(value.between(low, high), value)


def clamp(value: Column, low: Any, high: Any) -> Column:
    """Clamp out-of-range values to the nearest bound, preserving nulls."""
    return when(value < low, lit(low)).when(value > high, lit(high)).otherwise(value)


def is_out_of_range(value: Column, low: Any, high: Any) -> Column:
    """Check whether a value is outside the inclusive bounds; false for null."""
    return coalesce(~value.between(low, high), lit(False))


def known_values_differ(left: Column, right: Column) -> Column:
    """Check whether both values are non-null and unequal."""
    return coalesce(left != right, lit(False))
