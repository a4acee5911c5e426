"""Small aggregate tables for the sales rep dashboard. None contains names or emails."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from fieldlens.functions.measures import total
from fieldlens.functions.text import is_missing
from fieldlens.operators.joins import broadcast_if_small, union_with_label
from fieldlens.operators.semantic import Request
from fieldlens.plans.commercial import Commercial, has_positive_quantity
from fieldlens.plans.metrics.model import build_commercial_model, build_model_tables
from fieldlens.sources.lake import Lake

PANELS = {
    "app.headline": Request(
        ["n_prescriptions", "volume", "copay_total", "n_prescribers", "n_notes"],
        ["region", "month"],
    ),
    "app.volume_by_product_and_tier": Request(["volume"], ["product", "tier"]),
}


def refresh_dashboard(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the dashboard tables and return the monthly headline metrics by region.

    Writes ``app.headline``, ``app.volume_by_product_and_tier`` and ``app.row_acceptance``.
    """
    data = Commercial(spark, source_dir)
    model = build_commercial_model()
    tables = build_model_tables(data)
    panels = {name: model.query(tables, request) for name, request in PANELS.items()}
    panels["app.row_acceptance"] = _count_accepted_and_rejected(data)
    return Lake(spark, output_dir).replace_all(panels)["app.headline"]


def _count_accepted_and_rejected(data: Commercial) -> DataFrame:
    """Count accepted and rejected rows per source table. Master duplicates count as rejected."""

    def aggregate_counts(
        df: DataFrame, accepted_count: Column, row_count: Column
    ) -> DataFrame:
        n_accepted = total(accepted_count)
        return df.agg(
            n_accepted.alias("n_accepted"),
            (total(row_count) - n_accepted).alias("n_rejected"),
        )

    known_ids = broadcast_if_small(data.prescriber_ids.withColumn("known", lit(True)))
    prescription_counts = (
        data["prescriptions"]
        .groupBy("hcp_id")
        .agg(
            F.count("*").alias("count"),
            count_if(has_positive_quantity()).alias("positive"),
        )
        .join(known_ids, "hcp_id", "left")
    )
    one, count = lit(1), col("count")
    counts_by_table = {
        "hcp_master": aggregate_counts(
            data["hcp_master"].groupBy("hcp_id").count(), one, count
        ),
        "hcp_targeting": aggregate_counts(data["hcp_targeting"], one, one),
        "territory_performance": aggregate_counts(
            data["territory_performance"], one, one
        ),
        "prescriptions": aggregate_counts(
            prescription_counts, when(col("known"), col("positive")), count
        ),
        "field_notes": aggregate_counts(
            data["field_notes"], when(~is_missing("note_text"), 1), one
        ),
    }
    return union_with_label("table_name", counts_by_table)
