"""Per-entity trends, time series and running totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count_if,
    expr,
    least,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from fieldlens.functions.dates import in_last_days
from fieldlens.functions.measures import trend_direction, or_zero, sum_if
from fieldlens.operators.joins import union_by_name

_PERIOD_LENGTHS = {
    "week": "7 days",
    "month": "1 month",
    "quarter": "3 months",
    "year": "1 year",
}


@dataclass(frozen=True)
class TrendWindows:
    """A recent window of ``days`` days ending on ``as_of``, and a prior window of equal length.

    Equal-length windows avoid comparing a partial quarter with a full one.
    """

    day: str
    quantity: str
    as_of: date
    days: int

    def covers(self) -> Column:
        """Return a condition that is true for rows in either window."""
        return in_last_days(self.day, self.as_of, 2 * self.days)

    def sums(self) -> list[Column]:
        """Return the ``prior_qty`` and ``recent_qty`` aggregate expressions."""
        return [
            sum_if(in_window, self.quantity).alias(f"{name}_qty")
            for name, in_window in self._windows().items()
        ]

    def counts(self) -> list[Column]:
        """Return the ``prior_rows`` and ``recent_rows`` aggregate expressions."""
        return [
            count_if(in_window).alias(f"{name}_rows")
            for name, in_window in self._windows().items()
        ]

    def noise(self) -> Column:
        """Return an aggregate for the variance of ``recent_qty - prior_qty``, assuming no change.

        For independent events arriving at a constant rate, this is the sum of squared quantities.
        """
        return F.sum(when(self.covers(), F.pow(self.quantity, 2))).alias("noise")

    def compare(self, events_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Compute counts, sums, ``trend`` and ``change_ratio`` per key active in either window."""
        totals_df = (
            events_df.filter(self.covers())
            .groupBy(*keys)
            .agg(*self.counts(), *self.sums())
        )
        change_ratio = try_divide(col("recent_qty") - col("prior_qty"), "prior_qty")
        return totals_df.withColumns({"trend": trend(), "change_ratio": change_ratio})

    def _windows(self) -> dict[str, Column]:
        return {
            "prior": in_last_days(
                self.day, self.as_of - timedelta(days=self.days), self.days
            ),
            "recent": in_last_days(self.day, self.as_of, self.days),
        }


def trend() -> Column:
    """Return the trend direction from ``prior_qty`` to ``recent_qty``."""
    return trend_direction(col("recent_qty"), col("prior_qty"))


def build_dense_time_series(
    entities_df: DataFrame,
    events_df: DataFrame,
    date_col: str,
    quantity_col: str,
    date_range: tuple[date, date],
    grain: str = "month",
    moving_avg_periods: int = 3,
) -> DataFrame:
    """Return ``volume``, ``volume_change`` and ``moving_avg`` for every entity and period.

    ``entities_df`` must contain only the key columns. Each entity's volumes are collected into one
    map, bounded by the number of periods in ``date_range``, so the zero-filled rows are generated
    after the last shuffle and need no window function.
    """
    if grain not in _PERIOD_LENGTHS:
        raise ValueError(
            f"grain must be one of {', '.join(_PERIOD_LENGTHS)}, not {grain}"
        )
    keys = entities_df.columns
    step = expr(f"interval {_PERIOD_LENGTHS[grain]}")
    first_period, last_period = (trunc(lit(bound), grain) for bound in date_range)
    periods = sequence(first_period, last_period, step)
    volumes_df = (
        events_df.filter(
            (col(date_col) >= first_period) & (col(date_col) < last_period + step)
        )
        .groupBy(*keys, trunc(date_col, grain).alias("period"))
        .agg(F.sum(quantity_col).alias("volume"))
        .withColumn("index", (array_position(periods, col("period")) - 1).cast("int"))
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("index", "volume"))).alias("volumes"))
    )
    index = col("index")

    def lag_volume(lag: int) -> Column:
        return or_zero(try_element_at("volumes", index - lag))

    moving_avg = sum(lag_volume(lag) for lag in range(moving_avg_periods)) / least(
        index + 1, lit(moving_avg_periods)
    )
    return (
        entities_df.join(volumes_df, keys, "left")
        .select(*keys, "volumes", posexplode(periods).alias("index", grain))
        .select(
            *keys,
            grain,
            lag_volume(0).alias("volume"),
            when(index > 0, lag_volume(0) - lag_volume(1)).alias("volume_change"),
            moving_avg.alias("moving_avg"),
        )
    )


def running_totals_as_of(
    as_of_df: DataFrame,
    events_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    sums: Mapping[str, Column],
) -> DataFrame:
    """Return the running ``sums`` over events as of each distinct key and date in ``as_of_df``.

    Both inputs are unioned and aggregated to one row per key and date. This avoids a range join
    and bounds each window partition by the number of dates, even for a hot key.
    """
    amounts_df = events_df.select(
        *keys, date_col, *(value.alias(name) for name, value in sums.items())
    )
    requested_df = as_of_df.select(*keys, date_col, lit(True).alias("_asked"))
    daily_df = (
        union_by_name([amounts_df, requested_df])
        .groupBy(*keys, date_col)
        .agg(
            F.max("_asked").alias("_asked"), *(F.sum(name).alias(name) for name in sums)
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals_df = daily_df.withColumns(
        {name: or_zero(F.sum(name).over(running_window)) for name in sums}
    )
    return totals_df.filter("_asked").drop("_asked")
