"""Aggregation over high-cardinality keys with bounded task sizes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from fieldlens.operators import sizing

# A key is frequent from about this fraction of a task's rows, which yields this many sampled rows.
_FREQUENT_KEY_SHARE = 1 / 16
_MIN_SAMPLE_COUNT = 20


def aggregate_by_key_frequency(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``aggregate(df)``, where the aggregation never combines rows with different ``keys``.

    Map-side aggregation does not reduce rare keys, yet makes a task buffer all of its input. Rows
    with rare keys are therefore repartitioned first, with a partition count based on their volume.
    Only frequent keys are aggregated map-side. The sample that classifies the keys does not affect
    the result.
    """
    if sizing.fits_broadcast(df):
        return aggregate(df)
    key_hash = xxhash64(*keys)
    fraction = min(
        1.0, _MIN_SAMPLE_COUNT / (_FREQUENT_KEY_SHARE * sizing.ROWS_PER_TASK)
    )
    sample_counts = (
        df.sample(fraction=fraction, seed=0).groupBy(key_hash.alias("key")).count()
    )
    key_if_frequent = when(col("count") >= _MIN_SAMPLE_COUNT, col("key"))
    frequent_counts = dict(
        sample_counts.groupBy(key_if_frequent).agg(F.sum("count")).collect()
    )
    n_partitions = sizing.estimate_partitions(
        df.sparkSession, frequent_counts.pop(None, 0) / fraction
    )
    is_frequent = key_hash.isin(list(frequent_counts))
    rare_agg = aggregate(df.filter(~is_frequent).repartition(n_partitions, *keys))
    return (
        rare_agg.union(aggregate(df.filter(is_frequent)))
        if frequent_counts
        else rare_agg
    )
