"""Survivorship rules for deduplicating records and resolving conflicts between sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count,
    isnull,
    min_by,
    size,
    struct,
    when,
)

from fieldlens.operators.joins import lookup_join
from fieldlens.operators.ranking import first_row_per_group, add_row_numbers


def select_survivors(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` ascending with nulls last.

    The result is deterministic if ``order_by`` includes every non-key column.
    """
    return first_row_per_group(df, [key], _ascending(order_by))


def deduplicate(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the same rows as :func:`select_survivors`, with duplicate counts for each key.

    ``n_copies`` is the key's total row count and ``n_variants`` its distinct row count.
    """
    sort_key = struct(
        *(expr for name in order_by for expr in (isnull(name), col(name)))
    )
    return (
        df.groupBy(df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(key)
        .agg(
            min_by(struct(*df.columns), sort_key).alias("survivor"),
            F.sum("_copies").alias("n_copies"),
            count("*").alias("n_variants"),
        )
        .select("survivor.*", "n_copies", "n_variants")
    )


def with_dedup_outcome(
    df: DataFrame, key: str, order_by: Sequence[str], tiebreakers: Sequence[str]
) -> DataFrame:
    """Add ``copy_no``, the row number per key in survivorship order, and the row's ``outcome``.

    The survivor is ``used``, a later row that matches it on all ``order_by`` columns is a
    ``duplicate`` and any other is ``superseded``. The ``tiebreakers`` columns order equal rows.
    """
    order_values = struct(*order_by)
    numbered_df = add_row_numbers(
        df, [key], _ascending([*order_by, *tiebreakers]), "copy_no"
    )
    survivors_df = select_survivors(df, key, order_by).select(
        key, order_values.alias("_kept")
    )
    outcome = (
        when(col("copy_no") == 1, "used")
        .when(order_values == col("_kept"), "duplicate")
        .otherwise("superseded")
    )
    joined_df = lookup_join(numbered_df, survivors_df, key, row_id="copy_no")
    return joined_df.withColumn("outcome", outcome).drop("_kept")


def resolve_by_precedence(
    name: str, source_values: Mapping[str, Column], precedence: Sequence[str]
) -> dict[str, Column]:
    """Return columns that resolve one attribute across several sources.

    ``name`` is the first non-null value in ``precedence`` order, ``<name>_source`` is the source
    it came from, and ``<name>_conflict`` is true if any two non-null values differ.
    """
    if sorted(precedence) != sorted(source_values):
        raise ValueError(
            f"precedence must list each of {', '.join(source_values)} once"
        )
    distinct_values = array_distinct(array_compact(array(*source_values.values())))
    return {
        name: coalesce(*(source_values[source] for source in precedence)),
        f"{name}_source": coalesce(
            *(when(source_values[source].isNotNull(), source) for source in precedence)
        ),
        f"{name}_conflict": size(distinct_values) > 1,
    }


def _ascending(columns: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(column) for column in columns]
