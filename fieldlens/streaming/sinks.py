"""Idempotent ``foreachBatch`` sinks for exactly-once writes to lake tables.

Spark replays a micro-batch after a failure. Each table therefore commits the latest batch ID
together with that batch's rows, so a replayed batch can be detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from fieldlens.operators.upserts import KeyedTable
from fieldlens.sources.lake import Lake, Table, QuarantineSplit
from fieldlens.sources.literals import empty_df
from fieldlens.sources.scratch import scratch_scope

BatchHandler = Callable[[DataFrame, int], None]

_NO_BATCH = -1


def run_stream(
    stream_df: DataFrame,
    batch_handler: BatchHandler,
    lake: Lake,
    table_name: str,
    target_lag: str | None,
    output_mode: str = "append",
) -> None:
    """Run ``batch_handler`` on each micro-batch of ``stream_df`` until the query terminates.

    The checkpoint location is derived from the name of the output table, ``table_name``.
    Scratch tables are removed after each batch, so anything shared across batches must be created
    beforehand. If no file has ever arrived, an empty batch is processed to create the tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(lake.spark):
            batch_handler(batch_df, batch_id)

    trigger = {"processingTime": target_lag} if target_lag else {"availableNow": True}
    query = (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (lake.root / "streams" / table_name).path)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not lake[table_name].exists():
        batch_handler(empty_df(lake.spark, stream_df.schema), _NO_BATCH)


def append_once(
    table: Table, df: DataFrame, batch_id: int, partition_by: str | None = None
) -> None:
    """Append a batch to the table unless it is already committed."""
    if not _is_batch_committed(table, batch_id):
        table.append(df, partition_by, batch=batch_id)


def append_split_once(lake: Lake, split: QuarantineSplit, batch_id: int) -> None:
    """Append a batch's accepted and rejected rows, skipping any table that already committed it."""
    for table_name, staged in reversed(lake.stage_triaged(split).items()):
        if not _is_batch_committed(lake[table_name], batch_id):
            lake[table_name].append_staged(staged, batch=batch_id)


def merge_once(keyed_table: KeyedTable, changes_df: DataFrame, batch_id: int) -> None:
    """Merge a batch of changes into a keyed table unless it is already committed."""
    if not _is_batch_committed(keyed_table.table, batch_id):
        keyed_table.merge(changes_df, batch=batch_id)


def accumulate_once(
    table: Table,
    df: DataFrame,
    batch_id: int,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Add a batch's totals to a small aggregate table unless the batch is already committed."""
    if not _is_batch_committed(table, batch_id):
        combined_df = table.read().unionByName(df) if table.exists() else df
        table.replace(aggregate(combined_df), batch=batch_id)


def _is_batch_committed(table: Table, batch_id: int) -> bool:
    last_batch_id = table.mark("batch")
    return last_batch_id is not None and last_batch_id >= batch_id
