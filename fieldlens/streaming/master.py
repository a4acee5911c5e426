"""Streaming upserts of change data capture (CDC) events into the curated prescriber master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldlens.operators.upserts import KeyedTable
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.incremental.master_changes import (
    build_initial_master,
    keep_newest,
    prepare_upserts,
)
from fieldlens.session import run_concurrently
from fieldlens.sources.lake import Lake
from fieldlens.streaming.sinks import merge_once, run_stream

LIVE_MASTER_TABLE = "analytics.live_prescribers"


def stream_master_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    target_lag: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming changes into the curated master, keeping it equal to a full rebuild.

    Maintains ``analytics.live_prescribers``; invalid changes go to ``quarantine.live_master_changes``.
    An out-of-order change neither overwrites a newer one nor restores a deleted prescriber.
    """
    data = Commercial(spark, source_dir)
    lake = Lake(spark, output_dir)
    master = KeyedTable(lake[LIVE_MASTER_TABLE], "hcp_id", keep_newest)
    quarantine = KeyedTable(lake["quarantine.live_master_changes"], "change_id")
    if not master.table.exists():
        master.replace(data.with_targeting(build_initial_master(data)))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserts_df, invalid_df = prepare_upserts(batch_df)
        run_concurrently(
            spark,
            lambda: merge_once(quarantine, invalid_df, batch_id),
            lambda: merge_once(master, data.with_targeting(upserts_df), batch_id),
        )

    stream_df = data.sources.stream("hcp_changes", files_per_batch)
    run_stream(stream_df, upsert_batch, lake, LIVE_MASTER_TABLE, target_lag)
    active_df = master.read().filter(~col("deleted"))
    return active_df.select(
        "hcp_id", "specialty", "territory_id", "country", "tier", "last_change_id"
    )
