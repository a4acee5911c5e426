"""Data quality checks that each report on one type of defect in detail."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline_outer,
    lit,
    struct,
    to_date,
)

from fieldlens.functions.dates import month_start
from fieldlens.functions.measures import total, sum_if
from fieldlens.operators import integrity, profiling
from fieldlens.operators.joins import lookup_join, union_by_name, union_with_label
from fieldlens.operators.labels import spelling_status
from fieldlens.operators.rules import fail_rate
from fieldlens.plans.commercial import AS_OF, LABEL_COLUMNS, VALID_RANGES, Commercial

# Business key of each table, and the technical columns that differ between re-sent duplicates.
BUSINESS_KEYS = {
    "hcp_master": ("hcp_id",),
    "prescriptions": ("hcp_id", "product", "event_date"),
    "field_notes": ("hcp_id", "event_date"),
}
TECHNICAL_COLUMNS = ("prescription_id", "note_id", "received_at")

# (child table, parent table, join key)
FOREIGN_KEYS = (
    ("prescriptions", "hcp_master", "hcp_id"),
    ("field_notes", "hcp_master", "hcp_id"),
    ("hcp_targeting", "hcp_master", "hcp_id"),
    ("hcp_master", "territory_performance", "territory_id"),
    ("note_vectors", "field_notes", "note_id"),
)

# Expected days of history in each feed, keyed by its date column.
HISTORY_DAYS = {"prescription_date": 730, "note_date": 540}


def check_uniqueness(spark: SparkSession, source_dir: str) -> DataFrame:
    """List duplicate business keys, distinguishing exact duplicates from conflicting rows."""
    data = Commercial(spark, source_dir)
    date_renames = {"prescription_date": "event_date", "note_date": "event_date"}
    duplicates = {
        table: integrity.find_duplicate_keys(
            data[table].drop(*TECHNICAL_COLUMNS).withColumnsRenamed(date_renames), keys
        )
        for table, keys in BUSINESS_KEYS.items()
    }
    return union_with_label("table_name", duplicates).select(
        "table_name", "hcp_id", "product", "event_date", "n_rows", "n_variants", "kind"
    )


def check_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null keys, orphans and childless parents for each foreign key."""
    data = Commercial(spark, source_dir)
    return union_by_name(
        integrity.referential_integrity_report(data[child], data[parent], key).select(
            lit(child).alias("child_table"),
            lit(parent).alias("parent_table"),
            "n_rows",
            "n_null",
            "n_orphan_rows",
            "n_orphan_keys",
            "n_childless",
        )
        for child, parent, key in FOREIGN_KEYS
    )


def check_ranges(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count measures and dates that fall outside their expected bounds."""
    data = Commercial(spark, source_dir)
    date_bounds = {
        column: (as_of - timedelta(days), as_of)
        for column, days in HISTORY_DAYS.items()
    }
    bounds = {**VALID_RANGES, **date_bounds}
    reports = {
        table: profiling.count_range_violations(
            data[table],
            {name: bounds[name] for name in data[table].columns if name in bounds},
        )
        for table in (
            "prescriptions",
            "field_notes",
            "hcp_targeting",
            "territory_performance",
        )
    }
    return union_with_label("table_name", reports)


def check_label_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each raw label value as canonical, known alias, unknown or missing."""
    data = Commercial(spark, source_dir)
    reports = {}
    for table, column_kinds in LABEL_COLUMNS.items():
        value_counts = profiling.value_counts(data[table], list(column_kinds))
        reports[table] = data.labels.standardize_cells(value_counts, column_kinds)
    status = spelling_status(col("raw_value"), col("canonical"))
    return union_with_label("table_name", reports).select(
        "table_name",
        "column_name",
        "raw_value",
        "canonical",
        status.alias("status"),
        "n_rows",
    )


def check_tier_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report prescriber count and volume per master/targeting tier pair, flagging conflicts."""
    data = Commercial(spark, source_dir)
    volumes = data.dispensed.groupBy("hcp_id").agg(F.sum("quantity").alias("volume"))
    tier_pairs = (
        data.with_targeting(data.profiles, "inner")
        .join(volumes, "hcp_id", "left")
        .groupBy(
            "master_tier", "targeting_tier", col("tier_conflict").alias("conflict")
        )
        .agg(count("*").alias("n_prescribers"), total("volume").alias("volume"))
    )
    matched_count = (
        data.of_known_prescribers(data["hcp_targeting"]).agg(count("*")).scalar()
    )
    share = col("n_prescribers") / matched_count
    return tier_pairs.select(
        "master_tier",
        "targeting_tier",
        "n_prescribers",
        share.alias("share"),
        "volume",
        "conflict",
    )


def check_event_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count events that predate their prescriber's onboarding or have a mismatched region.

    These are warnings only: no job drops such rows.
    """
    data = Commercial(spark, source_dir)
    regions = data["territory_performance"].select(
        "territory_id", col("region").alias("home")
    )
    profiles = lookup_join(data.profiles, regions, "territory_id", row_id="hcp_id")
    profiles = profiles.select("hcp_id", "onboarded_date", "home")
    onboarded_date = col("onboarded_date")
    prescription_rules = {
        "prescription_before_onboarding": col("prescription_date") < onboarded_date
    }
    note_rules = {
        "note_before_onboarding": col("note_date") < onboarded_date,
        "note_region_differs": col("region") != col("home"),
    }
    prescriptions = data["prescriptions"].select("hcp_id", "prescription_date")
    notes = data["field_notes"].select("hcp_id", "note_date", "region")
    return _count_inconsistencies(prescriptions, profiles, prescription_rules).union(
        _count_inconsistencies(notes, profiles, note_rules)
    )


def check_join_fanout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how much a naive join on ``hcp_id`` would inflate prescription rows and volume."""
    data = Commercial(spark, source_dir)
    reports = {
        table: integrity.join_fanout(
            data["prescriptions"], data[table], "hcp_id", "quantity"
        )
        for table in ("hcp_master", "hcp_targeting", "field_notes")
    }
    return union_with_label("right_table", reports)


def check_arrival_lag(
    spark: SparkSession, source_dir: str, late_after_days: int = 2
) -> DataFrame:
    """Measure arrival lag per feed and month, to tune the allowed lateness of incremental jobs."""
    data = Commercial(spark, source_dir)
    changes = (
        data["hcp_changes"].select("change_id", "changed_at", "received_at").distinct()
    )
    feeds = {
        "prescriptions": (data["prescriptions"], "prescription_date"),
        "field_notes": (data["field_notes"], "note_date"),
        "hcp_changes": (changes, "changed_at"),
    }
    arrival_date = to_date("received_at")
    lags = {
        table: df.select(
            month_start(arrival_date).alias("month"),
            datediff(arrival_date, to_date(date_col)).alias("lag"),
        )
        for table, (df, date_col) in feeds.items()
    }
    group_cols = ["table_name", "month"]
    lag = col("lag")
    histogram = profiling.cumulative_histogram(
        union_with_label("table_name", lags), group_cols, "lag"
    )
    return histogram.groupBy(group_cols).agg(
        total("count").alias("n_rows"),
        sum_if(lag > late_after_days, "count").alias("n_late"),
        sum_if(lag < 0, "count").alias("n_early"),
        profiling.histogram_percentile("lag", 50).alias("p50_lag"),
        profiling.histogram_percentile("lag", 99).alias("p99_lag"),
        F.max(lag).alias("max_lag"),
    )


def _count_inconsistencies(
    events: DataFrame, profiles: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    """Count checked and failed events per rule, skipping events where the rule is null."""
    rule_summaries = [
        struct(
            lit(rule).alias("rule"),
            total(f"{rule}_checked").alias("n_checked"),
            total(f"{rule}_failed").alias("n_failed"),
            count_if(col(f"{rule}_failed") > 0).alias("n_prescribers"),
        )
        for rule in rules
    ]
    return (
        lookup_join(events, profiles, "hcp_id", "inner")
        .groupBy("hcp_id")
        .agg(
            *(
                count(is_violation).alias(f"{rule}_checked")
                for rule, is_violation in rules.items()
            ),
            *(
                count_if(is_violation).alias(f"{rule}_failed")
                for rule, is_violation in rules.items()
            ),
        )
        .agg(array(*rule_summaries).alias("outcomes"))
        .select(inline_outer("outcomes"))
        .select("*", fail_rate())
    )
