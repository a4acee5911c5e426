"""Row-level cleansing. No row is dropped silently, and raw values are kept alongside clean ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fieldlens.functions.measures import clamp, is_out_of_range, null_outside
from fieldlens.functions.text import is_missing
from fieldlens.operators.joins import flag_key_exists, union_with_label
from fieldlens.operators.rules import reconcile_row_counts, with_reasons
from fieldlens.plans.commercial import HCP_ID, LABEL_COLUMNS, VALID_RANGES, Commercial
from fieldlens.sources.lake import Lake, QuarantineSplit
from fieldlens.sources.schemas import id_column

# An out-of-range ratio or score is meaningless, so it is nulled. An out-of-range copay still
# represents a payment, so it is clamped.
COLUMN_REPAIRS = {
    "territory_performance": ("market_penetration", null_outside),
    "hcp_targeting": ("digital_engagement_score", null_outside),
    "prescriptions": ("copay_amount", clamp),
}


def standardize_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map every country, tier, priority and product label to its canonical form."""
    data = Commercial(spark, source_dir)
    standardized = {}
    for table, label_kinds in LABEL_COLUMNS.items():
        df = data[table].withColumnRenamed(id_column(table), "row_id")
        unpivoted = df.unpivot("row_id", list(label_kinds), "column_name", "raw_value")
        standardized[table] = data.labels.standardize_cells(unpivoted, label_kinds)
    return union_with_label("table_name", standardized).select(
        "table_name", "column_name", "row_id", "raw_value", "canonical"
    )


def normalize_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repair malformed prescriber ids in prescriptions and notes, and flag those in the master."""
    data = Commercial(spark, source_dir)
    keys_by_table = {
        table: data[table]
        .select(id_column(table), "hcp_id")
        .toDF("row_id", "raw_hcp_id")
        for table in ("prescriptions", "field_notes")
    }
    raw_id = col("raw_hcp_id")
    normalized_id = col("hcp_id")
    status = (
        when(is_missing(raw_id), "missing")
        .when(normalized_id.isNull(), "invalid")
        .when(normalized_id == raw_id, "clean")
        .otherwise("repaired")
    )
    df = union_with_label("table_name", keys_by_table).withColumn(
        "hcp_id", HCP_ID.normalize(raw_id)
    )
    return flag_key_exists(df, data["hcp_master"], "hcp_id", "known", "row_id").select(
        "table_name", "row_id", "raw_hcp_id", "hcp_id", status.alias("status"), "known"
    )


def repair_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or clamp out-of-range measures and flag them, without dropping any rows."""
    data = Commercial(spark, source_dir)
    repaired = {}
    for table, (column, repair_fn) in COLUMN_REPAIRS.items():
        value = col(column)
        bounds = VALID_RANGES[column]
        repaired[table] = data[table].select(
            col(id_column(table)).alias("row_id"),
            value.cast("decimal(13,3)").alias("raw_value"),
            repair_fn(value, *bounds).cast("decimal(13,3)").alias("clean_value"),
            is_out_of_range(value, *bounds).alias("repaired"),
        )
    return union_with_label("table_name", repaired)


def quarantine_bad_rows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split prescriptions and notes into accepted and rejected rows, and return the rejected ones.

    Writes ``analytics.accepted_<table>`` and ``quarantine.rejected_<table>``, the latter with all
    failure reasons. Nothing is published unless their row counts reconcile with the input.
    """
    data = Commercial(spark, source_dir)
    prescriptions = with_reasons(
        data["prescriptions"], data.prescription_rules, "prescription_id"
    )
    notes = with_reasons(data["field_notes"], data.note_rules)
    validated = {"prescriptions": prescriptions, "field_notes": notes}
    output_names = {
        t: (f"analytics.accepted_{t}", f"quarantine.rejected_{t}") for t in validated
    }

    def check_row_counts(written: dict[str, DataFrame]) -> None:
        reconcile_row_counts(
            {
                t: (data[t], [written[name] for name in output_names[t]])
                for t in validated
            }
        )

    splits = [
        QuarantineSplit(df, *output_names[table]) for table, df in validated.items()
    ]
    published = Lake(spark, output_dir).replace_all(
        {}, check=check_row_counts, triaged=splits
    )
    rejected_by_table = {
        table: published[rejected_name].withColumnRenamed(id_column(table), "row_id")
        for table, (_, rejected_name) in output_names.items()
    }
    return union_with_label("table_name", rejected_by_table).select(
        "table_name", "row_id", "hcp_id", "quantity", "reasons"
    )
