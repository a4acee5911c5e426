"""Row-level security: users see only prescribers in the territories and regions granted to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from fieldlens.functions.measures import total, sum_if
from fieldlens.operators.joins import lookup_join, union_by_name
from fieldlens.operators.sizing import with_reliable_size
from fieldlens.plans.commercial import (
    DEFAULT_ROLE,
    MASKING_POLICY,
    Commercial,
    has_positive_quantity,
)
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize

UNMASKED_ROLE = "steward"


def coverage(data: Commercial) -> DataFrame:
    """Return one row per user and granted territory; ``is_clear`` marks steward access."""
    grants = data["user_grants"]
    territories = data["territory_performance"].select("region", "territory_id")
    region_grants = lookup_join(
        grants.drop("territory_id"), territories, "region", "inner", "user_id"
    )
    return (
        union_by_name([grants.dropna(subset="territory_id"), region_grants])
        .groupBy("user_id", "territory_id")
        .agg(F.max(col("user_role").eqNullSafe(UNMASKED_ROLE)).alias("is_clear"))
    )


def filter_visible_rows(data: Commercial, df: DataFrame, user_id: int) -> DataFrame:
    """Filter any DataFrame with an ``hcp_id`` column to the rows that the user may see."""
    user_territories = (
        coverage(data).filter(col("user_id") == user_id).select("territory_id")
    )
    prescribers = lookup_join(
        data.profiles, user_territories, "territory_id", "left_semi", "hcp_id"
    )
    return lookup_join(
        df, with_reliable_size(prescribers.select("hcp_id")), "hcp_id", "left_semi"
    )


def row_access(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many prescribers, prescriptions and notes each user may see.

    Metrics are pre-aggregated by territory, so fact rows never fan out per user.
    """
    data = Commercial(spark, source_dir)
    metrics = ["n_prescribers", "n_prescriptions", "volume", "n_notes"]
    prescription_totals = (
        data["prescriptions"]
        .groupBy("hcp_id")
        .agg(
            count("*").alias("n_prescriptions"),
            sum_if(has_positive_quantity(), "quantity").alias("volume"),
        )
    )
    note_counts = data["field_notes"].groupBy("hcp_id").agg(count("*").alias("n_notes"))
    territory_totals = (
        data.profiles.withColumn("n_prescribers", lit(1))
        .join(prescription_totals, "hcp_id", "left")
        .join(note_counts, "hcp_id", "left")
        .groupBy("territory_id")
        .agg(*(F.sum(metric).alias(metric) for metric in metrics))
    )
    visible_totals = coverage(data).join(territory_totals, "territory_id")
    all_users = union_by_name([visible_totals, data["user_grants"].select("user_id")])
    return all_users.groupBy("user_id").agg(
        *(total(metric).alias(metric) for metric in metrics)
    )


def governed_profile_lookup(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Look up each question's prescriber, applying the requesting user's grants and masking.

    ``access`` is ``clear``, ``masked`` or ``denied``. Writes a PII-free audit log of the lookups
    to ``app.access_audit``.
    """
    data = Commercial(spark, source_dir)
    questions = data["rep_questions"].dropna(subset="hcp_id")
    profiles = lookup_join(questions, data.profiles, "hcp_id", row_id="question_id")
    # Regions expand to many territories, so materialize to get an actual size, not an estimate.
    grants = materialize(coverage(data))
    with_grants = lookup_join(
        profiles, grants, ["user_id", "territory_id"], row_id="question_id"
    )
    is_clear = col("is_clear")
    access = when(is_clear, "clear").when(~is_clear, "masked").otherwise("denied")
    masked = MASKING_POLICY.apply(
        with_grants, when(is_clear, UNMASKED_ROLE).otherwise(DEFAULT_ROLE)
    )
    audit_cols = ["question_id", "user_id", "hcp_id", access.alias("access")]
    Lake(spark, output_dir)["app.access_audit"].replace(
        with_grants.select(*audit_cols, "asked_at")
    )
    profile_cols = ("hcp_full_name", "email", "specialty")
    return masked.select(
        *audit_cols,
        *(when(is_clear.isNotNull(), col(name)).alias(name) for name in profile_cols),
    )
