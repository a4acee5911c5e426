"""Uniqueness and referential integrity checks, using per-key counts instead of the actual join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    sha2,
    struct,
    to_json,
    try_divide,
    when,
    xxhash64,
)

from fieldlens.functions.measures import or_zero, total, sum_if
from fieldlens.operators.grouping import aggregate_by_key_frequency
from fieldlens.operators.joins import lookup_join, union_by_name
from fieldlens.sources.scratch import materialize

# A child table with this column is pre-aggregated: the value is the number of rows represented.
ROW_COUNT = "_n_rows"


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicated keys with no null parts, classified as ``exact`` or ``conflicting``."""

    def count_variants(subset_df: DataFrame) -> DataFrame:
        return (
            subset_df.groupBy(df.columns)
            .agg(count("*").alias("_copies"))
            .groupBy(*keys)
            .agg(F.sum("_copies").alias("n_rows"), count("*").alias("n_variants"))
        )

    return (
        aggregate_by_key_frequency(df.dropna(subset=list(keys)), keys, count_variants)
        .filter(col("n_rows") > 1)
        .withColumn(
            "kind", when(col("n_variants") == 1, "exact").otherwise("conflicting")
        )
    )


def resent_rows(
    df: DataFrame, row_id: str, arrival_col: str, output_cols: Sequence[str]
) -> DataFrame:
    """Return rows that duplicate an earlier row, with its ``original_id`` and ``arrived`` time.

    Rows are compared null-safely on all columns except ``row_id`` and ``arrival_col``. Ties on
    arrival time go to the lowest id. Of the compared columns, only ``output_cols`` are returned;
    the rest are never persisted except as a SHA-256 digest.
    """
    content = struct(*df.drop(row_id, arrival_col).columns)
    # Duplicates are rare, so first filter out unique rows with a cheap content hash.
    hashed = df.withColumn("_hash", xxhash64(content))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter(col("count") > 1)
    )
    candidates = lookup_join(hashed, duplicate_hashes, "_hash", "left_semi", row_id)
    digest = sha2(to_json(content), 256).alias("_content")
    candidates = materialize(
        candidates.select(row_id, arrival_col, *output_cols, digest)
    )
    first_arrival = F.min(
        struct(col(arrival_col).alias("arrived"), col(row_id).alias("original_id"))
    )
    originals = (
        candidates.groupBy("_content")
        .agg(count("*").alias("_copies"), first_arrival.alias("_first"))
        .filter(col("_copies") > 1)
        .select("_content", "_first.*")
    )
    duplicates = lookup_join(candidates, originals, "_content", "inner", row_id)
    return duplicates.filter(col(row_id) != col("original_id")).drop("_content")


def referential_integrity_report(
    child: DataFrame, parent: DataFrame, key: str
) -> DataFrame:
    """Summarize a foreign key in one row: null keys, orphans, childless and duplicate parents.

    ``n_extra_rows`` is the number of rows that a left join would add to ``child``.
    """
    n_children = col("children")
    n_parents = col("parents")
    has_key = col(key).isNotNull()
    is_orphan = has_key & (n_parents == 0)
    is_duplicate = has_key & (n_parents > 1)
    return _count_by_key(child, parent, key).agg(
        total(n_children).alias("n_rows"),
        sum_if(~has_key, "children").alias("n_null"),
        sum_if(is_orphan, "children").alias("n_orphan_rows"),
        count_if(is_orphan).alias("n_orphan_keys"),
        count_if(has_key & (n_children == 0)).alias("n_childless"),
        count_if(is_duplicate).alias("n_repeated_keys"),
        total(when(is_duplicate, n_children * (n_parents - 1))).alias("n_extra_rows"),
    )


def join_fanout(
    left: DataFrame, right: DataFrame, key: str, quantity_col: str
) -> DataFrame:
    """Summarize in one row how an inner join would inflate ``left``'s rows and ``quantity_col``."""
    n_children = col("children")
    n_parents = col("parents")
    return (
        _count_by_key(left, right, key, quantity_col)
        .filter(col(key).isNotNull() & (n_children > 0) & (n_parents > 0))
        .agg(
            total(n_children).alias("matched_rows"),
            total(quantity_col).alias("matched_qty"),
            total(n_children * n_parents).alias("joined_rows"),
            total(col(quantity_col) * n_parents).alias("joined_qty"),
            or_zero(F.max(n_parents)).alias("max_fanout"),
        )
        .withColumn("inflation", try_divide("joined_qty", "matched_qty"))
    )


def _count_by_key(
    child: DataFrame, parent: DataFrame, key: str, *measure_cols: str
) -> DataFrame:
    weight = col(ROW_COUNT) if ROW_COUNT in child.columns else lit(1)
    sides = [
        child.select(key, weight.alias("children"), *measure_cols),
        parent.select(key, lit(1).alias("parents")),
    ]
    sums = [
        total(column).alias(column) for column in ("children", "parents", *measure_cols)
    ]
    return union_by_name(sides).groupBy(key).agg(*sums)
