"""Performance metrics. Facts are pre-aggregated by prescriber before joining to dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    month,
    when,
    year,
)

from fieldlens.functions.dates import in_last_days, month_start
from fieldlens.functions.measures import or_zero, safe_divide, total, sum_if
from fieldlens.operators.joins import broadcast_if_small
from fieldlens.operators.profiling import distinct_sketch
from fieldlens.operators.ranking import rank_within_peer_group, top_k_with_share
from fieldlens.plans.commercial import AS_OF, TREND_DAYS, Commercial

# Inclusive ranges of the digital engagement score.
ENGAGEMENT_BANDS = {"low": (0, 33), "medium": (34, 66), "high": (67, 100)}


def territory_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each territory's prescriber counts and volume: total, per rep and per 1,000 patients.

    Includes territories without prescribers and prescribers without a known territory, so the
    volumes reconcile with the accepted total.
    """
    data = Commercial(spark, source_dir)
    territory_totals = (
        data.profiles.join(_aggregate_volumes(data.dispensed), "hcp_id", "left")
        .groupBy("territory_id")
        .agg(
            count("*").alias("n_prescribers"),
            count("volume").alias("n_active"),
            F.sum("volume").alias("volume"),
        )
    )
    volume = or_zero("volume")
    return data.territories.join(territory_totals, "territory_id", "full").select(
        "territory_id",
        "region",
        "active_reps",
        "addressable_patients",
        "market_penetration",
        or_zero("n_prescribers").alias("n_prescribers"),
        or_zero("n_active").alias("n_active"),
        volume.alias("volume"),
        safe_divide(volume, col("active_reps")).alias("volume_per_rep"),
        safe_divide(1000 * volume, col("addressable_patients")).alias(
            "volume_per_1000"
        ),
    )


def peer_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank each prescriber by volume among peers with the same specialty and country."""
    data = Commercial(spark, source_dir)
    peer_keys = ["specialty", "country"]
    targeting_columns = ["priority", "digital_engagement_score"]
    volumes = data.prescribers.join(
        _aggregate_volumes(data.dispensed), "hcp_id", "left"
    ).select(
        "hcp_id", *peer_keys, or_zero("volume").alias("volume"), *targeting_columns
    )
    return rank_within_peer_group(volumes, peer_keys, "volume").select(
        "hcp_id",
        *peer_keys,
        "volume",
        "volume_rank",
        "percentile",
        "share",
        *targeting_columns,
    )


def top_prescribers(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    """Return the top ``k`` prescribers by volume per territory and product, with their share."""
    data = Commercial(spark, source_dir)
    volumes = _aggregate_volumes(data.with_canonical_product(data.dispensed), "product")
    volumes_with_territory = volumes.join(
        broadcast_if_small(data.profiles.select("hcp_id", "territory_id")), "hcp_id"
    )
    return top_k_with_share(
        volumes_with_territory, ["territory_id", "product"], "hcp_id", "volume", k
    )


def prescriber_reach_approx(
    spark: SparkSession, source_dir: str, spans: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Estimate distinct prescribers per product over trailing windows of ``spans`` months.

    Builds one HyperLogLog sketch per product and month, then unions them for longer windows.
    """
    data = Commercial(spark, source_dir)
    prescriptions = data.with_canonical_product(data.dispensed)
    prescriptions_with_month = prescriptions.withColumn(
        "month", month_start("prescription_date")
    )
    monthly_sketches = (
        data.of_known_prescribers(
            _aggregate_volumes(prescriptions_with_month, "product", "month")
        )
        .groupBy("product", "month")
        .agg(F.sum("volume").alias("volume"), distinct_sketch("hcp_id").alias("sketch"))
    )
    month_window = Window.partitionBy("product").orderBy(
        year("month") * 12 + month("month")
    )
    reach_columns = [
        hll_sketch_estimate(
            hll_union_agg("sketch").over(month_window.rangeBetween(1 - span, 0))
        ).alias(f"reach_{span}m")
        for span in spans
    ]
    return monthly_sketches.select("product", "month", "volume", *reach_columns)


def targeting_coverage(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF, days: int = TREND_DAYS
) -> DataFrame:
    """Return recent volume, in total and for uncontacted prescribers, by priority and engagement."""
    data = Commercial(spark, source_dir)
    volumes = _aggregate_volumes(
        data.dispensed.filter(in_last_days("prescription_date", as_of, days))
    )
    contacts = (
        data["field_notes"]
        .filter(in_last_days("note_date", as_of, days))
        .groupBy("hcp_id")
    )
    score = col("digital_engagement_score")
    bands = [
        when(score.between(*bounds), band) for band, bounds in ENGAGEMENT_BANDS.items()
    ]
    is_uncontacted = isnull("count")
    return (
        data.targeting.join(volumes, "hcp_id", "left")
        .join(contacts.count(), "hcp_id", "left")
        .groupBy("priority", coalesce(*bands, lit("unknown")).alias("band"))
        .agg(
            count("*").alias("n_prescribers"),
            total("volume").alias("recent_qty"),
            count_if(is_uncontacted).alias("n_uncontacted"),
            sum_if(is_uncontacted, "volume").alias("uncontacted_qty"),
        )
    )


def _aggregate_volumes(prescriptions: DataFrame, *group_columns: str) -> DataFrame:
    return prescriptions.groupBy("hcp_id", *group_columns).agg(
        F.sum("quantity").alias("volume")
    )
