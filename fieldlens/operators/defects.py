"""Defect injection at configurable rates, for testing quality rules on synthetic or real tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    lit,
    sort_array,
    when,
)

from fieldlens.functions.draws import UniformSampler
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.labels import LabelNormalizer


@dataclass(frozen=True)
class Defect:
    """A defect that replaces ``column`` with ``value`` (null by default) with probability ``rate``.

    Rows already affected by an earlier defect on the same column are skipped.
    """

    flag: str
    column: str
    rate: float
    value: Column | None = None


def inject(
    df: DataFrame, defects: Sequence[Defect], sampler: UniformSampler
) -> DataFrame:
    """Inject the defects, adding a boolean column for each that flags the affected rows."""
    dtypes = dict(df.dtypes)
    eligible_by_column = {defect.column: lit(True) for defect in defects}
    for defect in defects:
        is_affected = eligible_by_column[defect.column] & sampler.chance(
            defect.flag, defect.rate
        )
        corrupted_value = lit(defect.value).cast(dtypes[defect.column])
        value = when(col(defect.flag), corrupted_value).otherwise(col(defect.column))
        df = df.withColumn(defect.flag, is_affected).withColumn(defect.column, value)
        eligible_by_column[defect.column] &= ~col(defect.flag)
    return df


def rows_with_lowest_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Select rows to duplicate: all that share a key with the first ``n`` rows in key order."""
    return df.join(df.select(key).orderBy(key).limit(n), key, "left_semi")


def randomize_spellings(
    df: DataFrame,
    column: str,
    kind: str,
    normalizer: LabelNormalizer,
    sampler: UniformSampler,
) -> DataFrame:
    """Replace each label with a random alias of its canonical form; unknown labels are kept."""
    variants_df = (
        normalizer.aliases.filter(col("kind") == kind)
        .groupBy(col("canonical").alias("_meaning"))
        .agg(sort_array(collect_set("spelling")).alias("_variants"))
    )
    variant_index = sampler.integer(f"{column} spelling", 0, 2**30) % array_size(
        "_variants"
    )
    spelling = coalesce(get("_variants", variant_index.cast("int")), column)
    joined_df = lookup_join(
        normalizer.standardize(df, column, kind, into="_meaning"),
        variants_df,
        "_meaning",
    )
    return joined_df.withColumn(column, spelling).select(df.columns)
