"""Handle late-arriving prescriptions and prescriptions that arrive before their prescriber."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    struct,
    when,
)

from fieldlens.functions.dates import month_start
from fieldlens.functions.measures import total, sum_if
from fieldlens.operators.joins import lookup_join, union_by_name
from fieldlens.operators.rules import split_valid_invalid, with_reasons
from fieldlens.plans.commercial import Commercial, has_positive_quantity
from fieldlens.plans.incremental.master_changes import prepare_upserts
from fieldlens.sources.lake import Lake, Table, QuarantineSplit
from fieldlens.sources.scratch import materialize, tidy

FIRST_LOAD_CUTOFF = datetime(2026, 6, 1)

_ACCEPTED_TABLE = "analytics.linked_prescriptions"
_PENDING_TABLE = "quarantine.waiting_prescriptions"
_METRIC_COLUMNS = ("n_prescriptions", "volume")


@tidy
def retry_quarantined(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Release quarantined orphan rows whose prescriber now exists, and return each orphan's outcome.

    The first run validates prescriptions against the original master and splits them into
    ``analytics.linked_prescriptions`` and ``quarantine.waiting_prescriptions``. Later runs only
    revalidate the quarantined rows. ``change_id`` identifies the change that added the prescriber.
    """
    data = Commercial(spark, source_dir)
    lake = Lake(spark, output_dir)
    if not lake[_PENDING_TABLE].exists():
        validated = with_reasons(
            data["prescriptions"], data.prescription_rules, "prescription_id"
        )
        initial_rows = validated.withColumn("change_id", lit(None).cast("bigint"))
        lake.replace_all(
            {}, triaged=[QuarantineSplit(initial_rows, _ACCEPTED_TABLE, _PENDING_TABLE)]
        )

    is_resolved = col("change_id").isNotNull()
    released, pending = split_valid_invalid(
        materialize(_revalidate_quarantined(data, lake[_PENDING_TABLE].read()))
    )
    # A failure between the two writes leaves released rows in quarantine; don't append them twice.
    already_released = lake[_ACCEPTED_TABLE].read().filter(is_resolved)
    lake[_ACCEPTED_TABLE].append(
        released.join(already_released, "prescription_id", "left_anti")
    )
    accepted = lake[_ACCEPTED_TABLE].read()
    quarantined = lake[_PENDING_TABLE].replace(pending)

    orphans = union_by_name(
        [accepted.filter(is_resolved), quarantined.filter(is_resolved | _is_orphan())]
    )
    outcome = when(~is_resolved, "still_unknown").otherwise(
        coalesce("reasons", lit("released"))
    )
    return orphans.select(
        "prescription_id", "hcp_id", "quantity", "change_id", outcome.alias("outcome")
    )


@tidy
def refresh_late_months(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_load_before: datetime = FIRST_LOAD_CUTOFF,
) -> DataFrame:
    """Merge new prescriptions into the stored monthly volumes, rewriting only affected partitions.

    The first run loads ``analytics.monthly_volume`` with rows received before ``first_load_before``.
    Every run then adds rows received at or after the watermark, the latest ``received_at`` loaded.
    The watermark is committed with the rows, which also store the subtotals received exactly at
    that timestamp. A repeated or interrupted refresh therefore neither double-counts rows nor
    misses late rows whose timestamp equals the watermark.
    """
    data = Commercial(spark, source_dir)
    table = Lake(spark, output_dir)["analytics.monthly_volume"]
    if not table.exists():
        initial_totals = _aggregate_monthly(
            data, col("received_at") < _timestamp_literal(first_load_before.isoformat())
        )
        initial_rows = initial_totals.withColumns(
            {"added_volume": lit(0).cast("bigint"), "refresh": lit(0)}
        )
        table.replace(
            initial_rows,
            "month",
            refresh=0,
            loaded_through=_summarize_load(initial_totals).arrived,
        )
    _refresh_monthly_totals(data, table)
    is_rewritten = (col("refresh") > 0) & (col("refresh") == table.mark("refresh"))
    return table.read().select(
        "month",
        "hcp_id",
        "n_prescriptions",
        "volume",
        when(is_rewritten, col("added_volume")).otherwise(0).alias("added_volume"),
        is_rewritten.alias("month_rewritten"),
    )


def _revalidate_quarantined(data: Commercial, quarantined: DataFrame) -> DataFrame:
    """Update the failure reasons of quarantined rows to reflect the latest master changes."""
    latest_changes, _ = prepare_upserts(data["hcp_changes"])
    upserted_ids = latest_changes.filter(~col("deleted")).select(
        "hcp_id", "last_change_id"
    )
    is_resolved = _is_orphan() & col("last_change_id").isNotNull()
    remaining_reasons = when(has_positive_quantity(), "").otherwise("bad_quantity")
    updated_columns = {
        "reasons": when(is_resolved, remaining_reasons).otherwise(col("reasons")),
        "change_id": when(is_resolved, col("last_change_id")).otherwise(
            col("change_id")
        ),
    }
    joined = lookup_join(quarantined, upserted_ids, "hcp_id", row_id="prescription_id")
    return joined.withColumns(updated_columns).select(quarantined.columns)


def _is_orphan() -> Column:
    return col("reasons").contains("unknown_hcp")


def _refresh_monthly_totals(data: Commercial, table: Table) -> None:
    watermark = table.mark("loaded_through")
    incoming = _aggregate_monthly(
        data,
        col("received_at") >= _timestamp_literal(watermark) if watermark else lit(True),
    )
    already_counted = table.read().filter(
        col("arrived") == _timestamp_literal(watermark)
    )
    negated_metrics = [(-col(f"last_{name}")).alias(name) for name in _METRIC_COLUMNS]
    increment = _merge_totals(
        union_by_name(
            [incoming, already_counted.select("month", "hcp_id", *negated_metrics)]
        )
    )
    increment = materialize(increment.filter(col("n_prescriptions") > 0))
    load_summary = _summarize_load(increment)
    if not load_summary.months:
        return
    refresh_number = table.mark("refresh") + 1
    existing = (
        table.read().filter(col("month").isin(load_summary.months)).drop("added_volume")
    )
    combined = union_by_name(
        [existing, increment.withColumn("added_volume", col("volume"))]
    )
    updated_totals = _merge_totals(combined, "added_volume").withColumn(
        "refresh", lit(refresh_number)
    )
    table.replace_partitions(
        updated_totals, refresh=refresh_number, loaded_through=load_summary.arrived
    )


def _aggregate_monthly(data: Commercial, received_filter: Column) -> DataFrame:
    """Aggregate the prescriptions matching the filter by prescriber and month.

    ``arrived`` is the batch's latest ``received_at``, and the ``last_*`` columns are the subtotals
    received exactly at that timestamp.
    """
    batch = data.dispensed.filter(received_filter)
    max_received_at = _timestamp_literal(
        batch.agg(F.max("received_at").cast("string")).first()[0]
    )
    is_latest = col("received_at") == max_received_at
    monthly_totals = batch.groupBy(
        "hcp_id", month_start("prescription_date").alias("month")
    ).agg(
        count("*").alias("n_prescriptions"),
        F.sum("quantity").alias("volume"),
        count_if(is_latest).alias("last_n_prescriptions"),
        sum_if(is_latest, "quantity").alias("last_volume"),
    )
    return materialize(
        data.of_known_prescribers(monthly_totals).withColumn("arrived", max_received_at)
    )


def _merge_totals(df: DataFrame, *extra_metrics: str) -> DataFrame:
    """Sum metrics by month and prescriber, keeping the latest ``arrived`` and its subtotals."""
    sums = [total(name).alias(name) for name in (*_METRIC_COLUMNS, *extra_metrics)]
    latest_subtotals = F.max(
        struct("arrived", *(f"last_{name}" for name in _METRIC_COLUMNS))
    ).alias("last")
    return (
        df.groupBy("month", "hcp_id")
        .agg(*sums, latest_subtotals)
        .select("*", "last.*")
        .drop("last")
    )


def _summarize_load(monthly_totals: DataFrame):
    """Return a Row with the distinct ``months`` and the latest ``arrived`` timestamp as a string."""
    watermark = F.max("arrived").cast("string").alias("arrived")
    return monthly_totals.agg(collect_set("month").alias("months"), watermark).first()


def _timestamp_literal(text: str | None) -> Column:
    return lit(text).cast("timestamp_ntz")
