"""Date expressions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, trunc


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def quarter_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its quarter."""
    return trunc(date_col, "quarter")


def window_start(end_date: date, days: int) -> date:
    """Return the start date of the ``days``-day window ending on ``end_date``, inclusive."""
    return end_date - timedelta(days=days - 1)


def in_last_days(date_col: str, end_date: date, days: int) -> Column:
    """Check whether a date is in the ``days``-day window ending on ``end_date``, inclusive.

    The bounds are literals, so the predicate is pushed down to the Parquet scan.
    """
    return col(date_col).between(window_start(end_date, days), end_date)
