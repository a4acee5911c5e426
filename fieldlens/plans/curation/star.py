"""Build the star schema: cleaned fact tables, and dimensions with exactly one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fieldlens.functions.dates import month_start
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.rules import reconcile_row_counts, with_reasons
from fieldlens.plans.commercial import Commercial
from fieldlens.sources.lake import Lake, QuarantineSplit
from fieldlens.sources.schemas import CORE_TABLES


def curate_star_schema(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the curated star schema and return its prescriptions joined to their dimensions.

    See :func:`write_star_schema` for the output tables.
    """
    data = Commercial(spark, source_dir)
    data.sources.validate(*CORE_TABLES, "label_aliases")
    tables = write_star_schema(data, Lake(spark, output_dir))
    prescribers = tables["analytics.prescribers"].select(
        "hcp_id", "tier", "country", "territory_id"
    )
    dimensions = lookup_join(
        prescribers, tables["analytics.territories"], "territory_id", row_id="hcp_id"
    )
    facts = tables["analytics.prescriptions"]
    source = data["prescriptions"]
    return lookup_join(
        facts, dimensions, "hcp_id", "inner", "prescription_id", source
    ).select(
        "prescription_id",
        "hcp_id",
        "prescription_date",
        "month",
        "product",
        "quantity",
        "copay_amount",
        "tier",
        "country",
        "territory_id",
        "region",
        "market_penetration",
    )


def write_star_schema(data: Commercial, lake: Lake) -> dict[str, DataFrame]:
    """Overwrite the star schema if accepted and quarantined row counts reconcile with the input.

    The ``analytics`` layer gets ``prescribers``, ``territories``, ``prescriptions`` (partitioned by
    month) and ``notes``; the ``quarantine`` layer gets rejected ``prescriptions`` and ``notes``.
    """

    def check_row_counts(written: dict[str, DataFrame]) -> None:
        sources = {"prescriptions": data["prescriptions"], "notes": data["field_notes"]}
        reconcile_row_counts(
            {
                name: (
                    source,
                    [written[f"analytics.{name}"], written[f"quarantine.{name}"]],
                )
                for name, source in sources.items()
            }
        )

    dimensions = {
        "analytics.prescribers": data.prescribers,
        "analytics.territories": data.territories,
    }
    notes = with_reasons(data["field_notes"], data.note_rules)
    fact_splits = [
        _split_prescriptions(data),
        QuarantineSplit(notes, "analytics.notes", "quarantine.notes"),
    ]
    return lake.replace_all(dimensions, check=check_row_counts, triaged=fact_splits)


def _split_prescriptions(data: Commercial) -> QuarantineSplit:
    """Split prescriptions between the ``analytics`` and ``quarantine`` layers.

    Accepted rows are standardized and partitioned by month; rejected rows keep their raw values.
    """
    validated = with_reasons(
        data["prescriptions"], data.prescription_rules, "prescription_id"
    )
    columns = {
        "product": when(col("reasons") == "", col("product")).otherwise(
            col("raw_product")
        ),
        "month": month_start("prescription_date"),
    }
    df = data.with_canonical_product(validated).withColumns(columns)
    output_names = "analytics.prescriptions", "quarantine.prescriptions"
    return QuarantineSplit(
        df, *output_names, derived=["raw_product", "month"], partition_by="month"
    )
