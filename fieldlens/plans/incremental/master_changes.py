"""Apply upserts and deletes to the stored prescriber master.

Each stored row records the change that produced it, and deleted prescribers are kept as tombstones.
The latest change therefore always wins, even when changes are replayed or applied out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, max_by, struct, when

from fieldlens.operators.ranking import first_row_per_group
from fieldlens.operators.rules import RowRule, split_valid_invalid, with_reasons
from fieldlens.operators.upserts import KeyedTable
from fieldlens.plans.commercial import Commercial
from fieldlens.session import run_concurrently
from fieldlens.sources.lake import Lake
from fieldlens.sources.schemas import PROFILE_ATTRIBUTES


def merge_master_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge a batch of upserts and deletes into the stored master, and return the active rows.

    The first run initializes ``analytics.master`` from the deduplicated source. Invalid changes are
    written to ``quarantine.master_changes``.
    """
    data = Commercial(spark, source_dir)
    lake = Lake(spark, output_dir)
    master = KeyedTable(lake["analytics.master"], "hcp_id", keep_newest)
    if not master.table.exists():
        master.replace(build_initial_master(data))
    latest_changes, invalid_changes = prepare_upserts(data["hcp_changes"])
    run_concurrently(
        spark,
        lambda: KeyedTable(lake["quarantine.master_changes"], "change_id").merge(
            invalid_changes
        ),
        lambda: master.merge(latest_changes),
    )
    outcome = (
        when(isnull("last_change_id"), "unchanged")
        .when(col("in_source"), "updated")
        .otherwise("inserted")
    )
    active_rows = master.read().filter(~col("deleted"))
    return active_rows.select(
        "hcp_id", *PROFILE_ATTRIBUTES, "last_change_id", outcome.alias("outcome")
    )


def build_initial_master(data: Commercial) -> DataFrame:
    """Return the source profiles in the stored master schema, with no changes applied."""
    return data.profiles.withColumns(
        {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "last_change_id": lit(None).cast("bigint"),
            "deleted": lit(False),
            "in_source": lit(True),
        }
    )


def split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split changes into valid rows and invalid rows with their failure ``reasons``."""
    is_known_type = col("change_type").isin("upsert", "delete")
    rules = [
        RowRule("null_hcp", isnull("hcp_id")),
        RowRule("bad_change_type", ~is_known_type.eqNullSafe(True)),
    ]
    return split_valid_invalid(with_reasons(changes, rules))


def prepare_upserts(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each prescriber's latest valid change as a master row, and the invalid changes."""
    valid_changes, invalid_changes = split_changes(changes)
    latest_changes = first_row_per_group(
        valid_changes, ["hcp_id"], [desc("changed_at"), desc("change_id")]
    ).select(
        "hcp_id",
        *PROFILE_ATTRIBUTES,
        "changed_at",
        col("change_id").alias("last_change_id"),
        (col("change_type") == "delete").alias("deleted"),
        lit(False).alias("in_source"),
    )
    return latest_changes, invalid_changes.distinct()


def keep_newest(rows: DataFrame) -> DataFrame:
    """Keep the latest row for each prescriber, treating rows without a change as the oldest."""
    payload = struct(*rows.drop("hcp_id", "in_source").columns)
    merged = rows.groupBy("hcp_id").agg(
        max_by(payload, struct("changed_at", "last_change_id")).alias("newest"),
        F.max("in_source").alias("in_source"),
    )
    return merged.select("hcp_id", "newest.*", "in_source")
