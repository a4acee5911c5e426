"""Top-k selection, row numbering and ranking within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
)

from fieldlens.functions.measures import or_zero
from fieldlens.operators.joins import broadcast_if_small, lookup_join
from fieldlens.operators.sizing import with_reliable_size
from fieldlens.sources.scratch import materialize

# Scores equal to this many decimal places are tied, so floating-point noise cannot reorder hits.
SCORE_DECIMALS = 6


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``k`` rows per
    group, however large the group is.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(col(rank_col) <= k)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k(df, keys, order_by, 1, "_place").drop("_place")


def top_k_hits(
    hits: DataFrame, query_col: str, item_col: str, score_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` hits per query, with ``hit_rank`` by descending score, then by item."""
    order_by = [F.round(score_col, SCORE_DECIMALS).desc(), item_col]
    other_cols = [column for column in hits.columns if column != query_col]
    return top_k(hits, [query_col], order_by, k, "hit_rank").select(
        query_col, "hit_rank", *other_cols
    )


def top_k_with_share(
    df: DataFrame, keys: Sequence[str], item_col: str, measure: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` items, with their rank (``place``) and ``share`` of its total."""
    # Wrap the keys in a struct to make the join null-safe.
    keyed = df.select(struct(*keys).alias("_group"), item_col, measure)
    totals = keyed.groupBy("_group").agg(F.sum(measure).alias("_total"))
    top_items = top_k(keyed, ["_group"], [desc(measure), item_col], k, "place")
    share = try_divide(measure, "_total").alias("share")
    return top_items.join(totals, "_group").select(
        "_group.*", "place", item_col, measure, share
    )


def add_row_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number the rows of each group from 1 without shuffling a whole group into one partition.

    The rows are range-partitioned and numbered within each partition, then offset by the group's
    row count in the preceding partitions. If ``keys`` is empty, the whole table is one group.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned = materialize(partitioned)
    partition_cols = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only groups that span a partition boundary have an offset, so each partition has at most one.
    offsets = (
        partitioned.groupBy(partition_cols)
        .count()
        .select(*partition_cols, F.sum("count").over(preceding_window).alias("_offset"))
        .filter(col("_offset") > 0)
        .select(struct(*partition_cols).alias("_part"), "_offset")
    )
    local_row_number = row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order_by)
    )
    return (
        partitioned.withColumns(
            {"_part": struct(*partition_cols), output_col: local_row_number}
        )
        .join(broadcast_if_small(with_reliable_size(offsets)), "_part", "left")
        .select(*df.columns, (col(output_col) + or_zero("_offset")).alias(output_col))
    )


def rank_within_peer_group(
    df: DataFrame, peer_keys: Sequence[str], measure: str
) -> DataFrame:
    """Add ``<measure>_rank`` (dense, descending), ``percentile`` and ``share`` per peer group.

    The window runs over each group's distinct values instead of its rows. A non-negative integer
    measure that sums to T has fewer than sqrt(2T) + 1 distinct values.
    """
    df = materialize(df)
    join_key = struct(*peer_keys, measure).alias("_level")
    group_window = Window.partitionBy(*peer_keys)
    desc_window = group_window.orderBy(desc(measure))
    group_size = F.sum("count").over(group_window)
    n_below = group_size - F.sum("count").over(desc_window)
    group_total = F.sum(col(measure) * col("count")).over(group_window)
    value_ranks = (
        df.groupBy(*peer_keys, measure)
        .count()
        .select(
            join_key,
            row_number().over(desc_window).alias(f"{measure}_rank"),
            or_zero(try_divide(n_below, group_size - 1)).alias("percentile"),
            try_divide(measure, group_total).alias("share"),
        )
    )
    return lookup_join(
        df.select("*", join_key), with_reliable_size(value_ranks), "_level"
    ).drop("_level")
