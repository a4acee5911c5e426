"""Prescriber deduplication, golden records and lineage. Names are never used as match keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fieldlens.functions.text import lower_trim
from fieldlens.operators.components import group_by_shared_values
from fieldlens.operators.joins import flag_key_exists, union_by_name, union_with_label
from fieldlens.operators.survivorship import deduplicate, with_dedup_outcome
from fieldlens.plans.commercial import TIER_PRECEDENCE, Commercial, profile_order
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import tidy


def deduplicate_prescribers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep the earliest-onboarded master row for each prescriber and count its duplicates."""
    return deduplicate(
        Commercial(spark, source_dir)["hcp_master"], "hcp_id", profile_order()
    )


def golden_record(
    spark: SparkSession, source_dir: str, precedence: Sequence[str] = TIER_PRECEDENCE
) -> DataFrame:
    """Merge master and targeting into one record per prescriber, with tier source and conflicts.

    ``precedence`` sets the priority order of the sources ``targeting`` and ``master``. Prescribers
    present in only one source are kept.
    """
    data = Commercial(spark, source_dir)
    return data.with_targeting(data.profiles, "full", precedence).select(
        "hcp_id",
        "in_master",
        "in_targeting",
        "specialty",
        "territory_id",
        "country",
        "priority",
        "digital_engagement_score",
        "master_tier",
        "targeting_tier",
        "tier",
        "tier_source",
        "tier_conflict",
    )


def link_prescriber_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link the ids of one person transitively by shared emails in the master and its change log."""
    data = Commercial(spark, source_dir)
    email = when(col("email").contains("@"), lower_trim("email")).alias("address")
    id_email_pairs = union_by_name(
        data[table].select("hcp_id", email) for table in ("hcp_master", "hcp_changes")
    )
    components = group_by_shared_values(
        id_email_pairs.dropna(subset="hcp_id"), "hcp_id", "address"
    )
    return components.toDF("hcp_id", "person_id", "n_ids")


@tidy
def record_lineage(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record the source file, row index and curation outcome of each raw prescriber row.

    Writes ``analytics.prescriber_lineage``.
    """
    data = Commercial(spark, source_dir)
    source_cols = {
        "source_file": col("_metadata.file_path"),
        "source_row": col("_metadata.row_index"),
    }
    master, targeting = (
        data.labels.standardize(
            data[table].withColumns(source_cols), "hcp_tier", "tier", into="tier"
        )
        for table in ("hcp_master", "hcp_targeting")
    )
    has_tier = col("tier").isNotNull()
    ranked = with_dedup_outcome(master, "hcp_id", profile_order(), list(source_cols))
    ranked = flag_key_exists(
        ranked, targeting.filter(has_tier), "hcp_id", "overruled", "copy_no"
    )
    outcomes_by_table = {
        "hcp_master": ranked.withColumn(
            "gave_tier", (col("outcome") == "used") & has_tier & ~col("overruled")
        ),
        "hcp_targeting": targeting.withColumns(
            {"copy_no": lit(1), "outcome": lit("used"), "gave_tier": has_tier}
        ),
    }
    lineage = union_with_label("source_table", outcomes_by_table).select(
        "hcp_id",
        "source_table",
        col("copy_no").cast("int"),
        "outcome",
        "gave_tier",
        *source_cols,
    )
    return Lake(spark, output_dir)["analytics.prescriber_lineage"].replace(lineage)
