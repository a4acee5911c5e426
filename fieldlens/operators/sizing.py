"""Size estimates for choosing between a broadcast and a shuffle. None of them affects results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row, SparkSession

from fieldlens.sources.scratch import materialize

# Below this much input per core, there are too few Parquet row groups to keep every core busy.
_BYTES_PER_CORE = 64 * 1024 * 1024
# This many narrow rows use tens of megabytes in a sort or a hash table.
ROWS_PER_TASK = 500_000


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of ``rows`` without triggering a Spark job.

    An input of unknown size is treated as very large.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether everything ``rows`` reads is within ``spark.sql.autoBroadcastJoinThreshold``.

    This bounds frames that filter, aggregate or join their inputs one to one.
    """
    return input_bytes(rows) <= broadcast_limit(rows.sparkSession)


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def with_reliable_size(rows: DataFrame) -> DataFrame:
    """Return ``rows`` with a reliable size estimate, materializing it if its inputs are large."""
    return rows if fits_broadcast(rows) else materialize(rows)


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect up to ``limit`` rows; return None if there are more, so the caller must join."""
    head = rows.take(limit + 1)
    return head if len(head) <= limit else None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive execution coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_rows: float) -> int:
    """Estimate how many partitions ``n_rows`` rows need for each partition to fit in memory.

    Spark sizes partitions by compressed bytes, a poor proxy for the memory that narrow rows use.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_PER_TASK))


def spread(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Inputs that are large or have at least one file per core are returned unchanged.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if input_bytes(rows) >= cores * _BYTES_PER_CORE or len(rows.inputFiles()) >= cores:
        return rows
    return rows.repartition(cores, row_id)
