"""Streaming prescription jobs: curation, data quality alerts and per-prescriber trends."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date

from fieldlens.functions.dates import month_start
from fieldlens.operators.joins import union_with_label
from fieldlens.operators.rules import (
    exceeds_threshold,
    count_failures,
    fail_rate,
    with_reasons,
)
from fieldlens.operators.trends import trend
from fieldlens.operators.upserts import KeyedTable
from fieldlens.plans.commercial import (
    AS_OF,
    Commercial,
    has_positive_quantity,
    volume_windows,
)
from fieldlens.sources.lake import Lake, QuarantineSplit
from fieldlens.sources.scratch import materialize
from fieldlens.streaming.sinks import accumulate_once, run_stream, append_split_once

DAILY_THRESHOLDS = {"null_hcp": 0.10, "unknown_hcp": 0.10, "bad_quantity": 0.05}


def stream_curate_prescriptions(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    target_lag: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean incoming prescriptions and return the union of accepted and rejected rows.

    Appends to ``analytics.live_prescriptions`` (partitioned by month) and
    ``quarantine.live_prescriptions``.
    """
    data = Commercial(spark, source_dir)
    lake = Lake(spark, output_dir)
    curated_name = "analytics.live_prescriptions"
    quarantine_name = "quarantine.live_prescriptions"

    def curate_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated_df = with_reasons(
            batch_df, data.prescription_rules, "prescription_id"
        )
        normalized_df = data.with_canonical_product(validated_df)
        dated_df = normalized_df.withColumn("month", month_start("prescription_date"))
        append_split_once(
            lake,
            QuarantineSplit(
                dated_df, curated_name, quarantine_name, ["month"], "month"
            ),
            batch_id,
        )

    stream_df = data.sources.stream("prescriptions", files_per_batch)
    run_stream(stream_df, curate_batch, lake, curated_name, target_lag)
    outputs = {
        "accepted": lake[curated_name].read(),
        "rejected": lake[quarantine_name].read(),
    }
    combined_df = union_with_label("status", outputs).fillna("", "reasons")
    return combined_df.select(
        "prescription_id",
        "hcp_id",
        "product",
        "prescription_date",
        "quantity",
        "status",
        "reasons",
    )


def stream_quality_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    target_lag: str | None = None,
    files_per_batch: int | None = None,
    thresholds: Mapping[str, float] = DAILY_THRESHOLDS,
) -> DataFrame:
    """Monitor failure rates by arrival date and keep one active alert per breached day and rule.

    Writes counts to ``app.daily_quality`` and alerts to ``app.daily_quality_alerts``. An alert
    is cleared when later rows bring that day's failure rate back under the threshold.
    """
    data = Commercial(spark, source_dir)
    lake = Lake(spark, output_dir)
    daily_table = lake["app.daily_quality"]
    alerts_name = "app.daily_quality_alerts"

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_checked", "n_failed"))
        return (
            counts_df.groupBy("window_day", "rule").agg(*sums).select("*", fail_rate())
        )

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        dated_df = batch_df.withColumn("window_day", to_date("received_at"))
        counts_df = count_failures(dated_df, data.prescription_rules, by=["window_day"])
        accumulate_once(daily_table, counts_df, batch_id, aggregate_counts)
        lake[alerts_name].replace(
            daily_table.read().filter(exceeds_threshold(thresholds))
        )

    stream_df = data.sources.stream("prescriptions", files_per_batch)
    run_stream(
        stream_df.select("hcp_id", "quantity", "received_at"),
        update_alerts,
        lake,
        alerts_name,
        target_lag,
    )
    return lake[alerts_name].read()


def stream_prescriber_trends(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    target_lag: str | None = None,
    files_per_batch: int | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Maintain each prescriber's running volume and trend in ``app.prescriber_trends``.

    The state store holds one row of totals per prescriber and emits only updated rows. These
    overwrite the stored totals, so replays are idempotent. The state depends on ``as_of``; to
    change that date, restart with a new ``output_dir``.
    """
    data = Commercial(spark, source_dir)
    lake = Lake(spark, output_dir)
    table_name = "app.prescriber_trends"
    trends_table = KeyedTable(lake[table_name], "hcp_id")
    if lake[table_name].mark("as_of", str(as_of)) != str(as_of):
        raise ValueError(
            f"{table_name} holds trends as of {lake[table_name].mark('as_of')}, not {as_of}"
        )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize first: Spark only commits state for a fully read batch; a join may stop early.
        known_df = data.of_known_prescribers(materialize(batch_df))
        trends_table.merge(known_df.withColumn("trend", trend()), as_of=str(as_of))

    totals_df = (
        data.sources.stream("prescriptions", files_per_batch)
        .filter(has_positive_quantity() & col("hcp_id").isNotNull())
        .groupBy("hcp_id")
        .agg(
            count("*").alias("n_prescriptions"),
            F.sum("quantity").alias("volume"),
            F.max("prescription_date").alias("last_date"),
            *volume_windows(as_of).sums(),
        )
    )
    run_stream(
        totals_df, upsert_batch, lake, table_name, target_lag, output_mode="update"
    )
    return trends_table.read()
