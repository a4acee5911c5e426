"""SCD Type 2 history of prescriber profiles, with prescription metrics for each version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    expr,
    isnull,
    last,
    lit,
    struct,
    to_date,
)

from fieldlens.errors import ReconciliationError
from fieldlens.operators.joins import union_by_name
from fieldlens.operators.ranking import first_row_per_group, add_row_numbers
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.incremental.master_changes import split_changes
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize, tidy

HISTORY_TABLE = "analytics.prescriber_history"
_VERSION_KEY = ["hcp_id", "version_no"]
_METRIC_COLUMNS = ["n_prescriptions", "volume"]


@tidy
def prescriber_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the profile history and attribute prescriptions to the territory and tier in effect.

    The master profile is the first version. Each valid change closes the current version at
    ``changed_at``, and an upsert opens the next; timestamp ties go to the highest ``change_id``.
    ``valid_from`` is inclusive, ``valid_to`` is exclusive, and null means unbounded. A prescription
    is attributed to the version in effect at the start of its day. Overwrites
    ``analytics.prescriber_history``, which has no names or emails, only if no versions overlap.
    """
    data = Commercial(spark, source_dir)
    versions = materialize(_versions(data))
    history = versions.join(
        _aggregate_by_version(data, versions), _VERSION_KEY, "left"
    ).fillna(0, _METRIC_COLUMNS)
    history = history.select(
        *_VERSION_KEY,
        "change_id",
        "valid_from",
        "valid_to",
        "territory_id",
        "tier",
        *_METRIC_COLUMNS,
    )
    stored = Lake(spark, output_dir).replace_all(
        {HISTORY_TABLE: history},
        check=lambda written: assert_no_overlapping_versions(written[HISTORY_TABLE]),
    )
    return stored[HISTORY_TABLE]


def assert_no_overlapping_versions(history: DataFrame) -> None:
    """Raise :class:`ReconciliationError` unless each version ends by the start of the next."""
    next_versions = history.select("hcp_id", col("version_no") - 1, "valid_from")
    version_pairs = history.join(
        next_versions.toDF(*_VERSION_KEY, "next_from"), _VERSION_KEY
    )
    start = coalesce("valid_from", "valid_to")
    end = col("valid_to")
    if not version_pairs.filter(
        ~end.between(start, col("next_from")).eqNullSafe(True)
    ).isEmpty():
        raise ReconciliationError("versions of a prescriber overlap")


def _versions(data: Commercial) -> DataFrame:
    """Build one row per profile version, with its validity interval.

    Events are numbered using range partitioning and self-joined to the next event, which avoids
    skew when one prescriber has many changes.
    """
    attributes = ["hcp_id", "territory_id", "hcp_tier"]
    valid_changes = split_changes(data["hcp_changes"])[0].select(
        *attributes, "change_id", "change_type", col("changed_at").alias("valid_from")
    )
    deduplicated_changes = first_row_per_group(
        valid_changes, ["hcp_id", "valid_from"], [desc("change_id")]
    )
    profiles = data.profiles.select(*attributes, lit("upsert").alias("change_type"))
    events = materialize(union_by_name([deduplicated_changes, profiles]))
    events = materialize(
        add_row_numbers(events, ["hcp_id"], ["valid_from"], "event_no")
    )
    version_ends = events.select("hcp_id", col("event_no") - 1, "valid_from")
    version_starts = add_row_numbers(
        events.filter("change_type = 'upsert'"),
        ["hcp_id"],
        ["event_no"],
        _VERSION_KEY[1],
    )
    event_key = ["hcp_id", "event_no"]
    versions = version_starts.join(
        version_ends.toDF(*event_key, "valid_to"), event_key, "left"
    )
    versions = versions.withColumn("version_no", col("version_no").cast("int"))
    return data.labels.standardize(versions, "hcp_tier", "tier", into="tier")


def _aggregate_by_version(data: Commercial, versions: DataFrame) -> DataFrame:
    """Aggregate prescription metrics per version.

    Each window partition holds at most one daily total and one new version per day.
    """
    intervals = versions.select(
        *_VERSION_KEY,
        _ceil_to_day("valid_from").alias("day"),
        _ceil_to_day("valid_to").alias("until"),
    )
    intervals = intervals.filter(~(col("day") == col("until")).eqNullSafe(True))
    daily_totals = data.dispensed.groupBy(
        "hcp_id", col("prescription_date").alias("day")
    ).agg(count("*").alias("n_prescriptions"), F.sum("quantity").alias("volume"))
    version_starts = intervals.select(
        "hcp_id", "day", struct("version_no", "until").alias("version")
    )
    forward_fill_window = Window.partitionBy("hcp_id").orderBy("day", isnull("version"))
    return (
        union_by_name([version_starts, daily_totals])
        .withColumn(
            "version", last("version", ignorenulls=True).over(forward_fill_window)
        )
        .select("hcp_id", "day", "version.*", *_METRIC_COLUMNS)
        .filter(isnull("until") | (col("day") < col("until")))
        .groupBy(_VERSION_KEY)
        .agg(*(F.sum(name).alias(name) for name in _METRIC_COLUMNS))
    )


def _ceil_to_day(timestamp_col: str) -> Column:
    """Round a timestamp up to the first date that starts at or after it."""
    return date_add(to_date(col(timestamp_col) - expr("INTERVAL 1 MICROSECOND")), 1)
