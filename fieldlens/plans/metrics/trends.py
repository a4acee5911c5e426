"""Prescription volume trends per prescriber."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators.sizing import spread
from fieldlens.operators.trends import build_dense_time_series
from fieldlens.plans.commercial import AS_OF, TREND_DAYS, Commercial, volume_windows


def volume_series(
    spark: SparkSession,
    source_dir: str,
    as_of: date = AS_OF,
    days_back: int = 730,
    grain: str = "month",
) -> DataFrame:
    """Build a dense volume time series per prescriber, with period change and moving average.

    Covers whole periods, from the one ``days_back`` days before ``as_of`` to the one containing it.
    """
    data = Commercial(spark, source_dir)
    date_range = (as_of - timedelta(days=days_back), as_of)
    prescribers = spread(data.prescriber_ids, "hcp_id")
    return build_dense_time_series(
        prescribers, data.dispensed, "prescription_date", "quantity", date_range, grain
    )


def trend_direction(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, days: int = TREND_DAYS
) -> DataFrame:
    """Classify the volume trend of each prescriber and product as down, flat or up.

    The trend is noisy when a window has few prescriptions, so the counts are included.
    """
    data = Commercial(spark, source_dir)
    prescriptions = data.with_canonical_product(data.dispensed)
    trends = volume_windows(as_of, days).compare(prescriptions, ["hcp_id", "product"])
    return data.of_known_prescribers(trends)
