"""Data-quality rules, evaluated as aggregate failure counts or per-row failure reasons."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    inline_outer,
    lag,
    lit,
    struct,
    try_divide,
    try_element_at,
    when,
)

from fieldlens.errors import ReconciliationError
from fieldlens.functions.arrays import nested_literal
from fieldlens.functions.measures import total, sum_if
from fieldlens.operators.joins import (
    broadcast_if_small,
    flag_key_exists,
    lookup_join,
    prune_to_keys,
)
from fieldlens.operators.profiling import count_rows


@dataclass(frozen=True)
class RowRule:
    """Row-level check that fails when the ``fails`` condition is true."""

    name: str
    fails: Column


@dataclass(frozen=True)
class ForeignKeyRule:
    """Checks that ``key`` exists in ``parent``. Null keys fail only if ``required`` is set."""

    name: str
    key: str
    parent: DataFrame
    required: bool = False

    def fails(self, key_exists: Column) -> Column:
        """Return the failure condition, given whether the row's key exists in the parent."""
        return ~key_exists if self.required else ~key_exists & col(self.key).isNotNull()


@dataclass(frozen=True)
class UniqueRule:
    """Checks that non-null ``key`` values are unique. Each occurrence after the first fails."""

    name: str
    key: str


Rule = RowRule | ForeignKeyRule | UniqueRule


def count_failures(
    df: DataFrame,
    rules: Sequence[Rule],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Compute ``n_checked``, ``n_failed`` and ``fail_rate`` per ``rule`` and group in one scan.

    Rows are pre-aggregated by key before joining to parent tables, so a hot key joins as one row.
    ``weight`` optionally names a column holding the number of rows each input row represents.
    """
    keys = list(
        dict.fromkeys(rule.key for rule in rules if not isinstance(rule, RowRule))
    )
    row_rules = [rule for rule in rules if isinstance(rule, RowRule)]
    weighted = df.withColumn("_rows", col(weight) if weight else lit(1))
    key_counts = weighted.groupBy(*by, *keys).agg(
        F.sum("_rows").alias("_rows"),
        *(
            sum_if(rule.fails, "_rows").alias(_rule_column_name(rule))
            for rule in row_rules
        ),
    )
    for rule in rules:
        if isinstance(rule, ForeignKeyRule):
            parent_keys = (
                rule.parent.select(rule.key)
                .distinct()
                .withColumn(_rule_column_name(rule), lit(True))
            )
            if keys == [rule.key]:
                parent_keys = broadcast_if_small(prune_to_keys(parent_keys, df, keys))
                key_counts = key_counts.join(parent_keys, rule.key, "left")
            else:
                key_counts = lookup_join(key_counts, parent_keys, rule.key)
    rule_results = [
        struct(lit(rule.name).alias("rule"), _failure_count(rule).alias("n_failed"))
        for rule in rules
    ]
    return (
        key_counts.groupBy(*by)
        .agg(total("_rows").alias("n_checked"), array(*rule_results).alias("outcomes"))
        .select(*by, "n_checked", inline_outer("outcomes"))
        .select(*by, "rule", "n_checked", "n_failed", fail_rate())
    )


def fail_rate() -> Column:
    """Return ``n_failed`` divided by ``n_checked``, or null if no rows were checked."""
    return try_divide("n_failed", "n_checked").alias("fail_rate")


def exceeds_threshold(thresholds: Mapping[str, float], default: float = 0.0) -> Column:
    """Return whether ``fail_rate`` is strictly above the threshold for the row's ``rule``."""
    rule_threshold = try_element_at(
        nested_literal(dict(thresholds), "map<string,double>"), col("rule")
    )
    return coalesce(
        col("fail_rate") > coalesce(rule_threshold, lit(default)), lit(False)
    )


def with_previous_rate(rates: DataFrame, period_col: str) -> DataFrame:
    """Add each rule's ``previous_rate`` from its latest earlier period and a ``worsened`` flag."""
    previous_rate = lag("fail_rate").over(
        Window.partitionBy("rule").orderBy(period_col)
    )
    worsened = col("fail_rate") > col("previous_rate")
    return rates.withColumn("previous_rate", previous_rate).withColumn(
        "worsened", worsened
    )


def with_reasons(
    df: DataFrame, rules: Sequence[RowRule | ForeignKeyRule], row_id: str | None = None
) -> DataFrame:
    """Add ``reasons``, the comma-separated names of all failed rules (empty for valid rows)."""
    checked_df, reasons = df, []
    for rule in rules:
        if isinstance(rule, ForeignKeyRule):
            checked_df = flag_key_exists(
                checked_df, rule.parent, rule.key, _rule_column_name(rule), row_id
            )
            reasons.append(when(rule.fails(col(_rule_column_name(rule))), rule.name))
        else:
            reasons.append(when(rule.fails, rule.name))
    return checked_df.select(*df.columns, concat_ws(",", *reasons).alias("reasons"))


def split_valid_invalid(checked_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid DataFrames. Only the invalid rows keep ``reasons``."""
    is_valid = col("reasons") == ""
    return checked_df.filter(is_valid).drop("reasons"), checked_df.filter(~is_valid)


def reconcile_row_counts(
    splits: Mapping[str, tuple[DataFrame, Sequence[DataFrame]]],
) -> None:
    """Raise ``ReconciliationError`` if an input's row count differs from its outputs' total."""
    dataframes = {}
    for name, (source, outputs) in splits.items():
        dataframes[name] = source
        dataframes.update({f"{name}/{i}": output for i, output in enumerate(outputs)})
    counts = dict(count_rows(dataframes).take(len(dataframes)))
    for name, (_, outputs) in splits.items():
        output_count = sum(counts[f"{name}/{i}"] for i in range(len(outputs)))
        if output_count != counts[name]:
            raise ReconciliationError(
                f"{name}: {counts[name]} rows came in but {output_count} went out"
            )


def _rule_column_name(rule: Rule) -> str:
    return f"_{rule.name}"


def _failure_count(rule: Rule) -> Column:
    if isinstance(rule, RowRule):
        return total(_rule_column_name(rule))
    if isinstance(rule, ForeignKeyRule):
        return sum_if(rule.fails(col(_rule_column_name(rule)).isNotNull()), "_rows")
    return sum_if(col(rule.key).isNotNull(), "_rows") - count_distinct(rule.key)
