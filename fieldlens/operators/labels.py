"""Normalize label aliases to their canonical form."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, try_element_at, when

from fieldlens.functions.arrays import nested_literal
from fieldlens.functions.text import lower_trim
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.sizing import collect_if_small


class LabelNormalizer:
    """Normalize labels using an alias table of ``kind``, lowercase ``spelling`` and ``canonical``.

    Up to ``max_inline`` aliases are inlined as a map literal, which avoids a join and costs nothing
    when the output column is unused. Larger tables are joined.
    """

    def __init__(self, aliases: DataFrame, max_inline: int = 256):
        self.aliases = aliases
        self._inline: dict[str, dict[str, str]] | None = None
        alias_rows = collect_if_small(aliases, max_inline)
        if alias_rows is not None:
            self._inline = defaultdict(dict)
            for alias in alias_rows:
                self._inline[alias.kind][alias.spelling] = alias.canonical

    def standardize(
        self, df: DataFrame, column: str, kind: Column | str, into: str | None = None
    ) -> DataFrame:
        """Replace ``column`` with its canonical form, or write the result to ``into``.

        Matching ignores case and surrounding spaces. Unknown spellings become null; no rows are
        dropped.
        """
        into = into or column
        if self._inline is not None:
            aliases_by_kind = nested_literal(
                self._inline, "map<string,map<string,string>>"
            )
            alias_map = try_element_at(aliases_by_kind, lit(kind))
            return df.withColumn(into, try_element_at(alias_map, lower_trim(column)))
        join_keys = {"_kind": lit(kind), "_spelling": lower_trim(column)}
        lookup_df = self.aliases.select("kind", "spelling", "canonical").toDF(
            *join_keys, "_canonical"
        )
        joined = lookup_join(df.withColumns(join_keys), lookup_df, list(join_keys))
        return joined.withColumn(into, col("_canonical")).drop(*lookup_df.columns)

    def standardize_cells(
        self, cells: DataFrame, kind_by_column: Mapping[str, str]
    ) -> DataFrame:
        """Add the ``canonical`` form of each ``raw_value``, using its ``column_name``'s kind."""
        kind = nested_literal(dict(kind_by_column), "map<string,string>")[
            col("column_name")
        ]
        return self.standardize(cells, "raw_value", kind, into="canonical")

    def canonical_values(self, kind: str) -> DataFrame:
        """Return the distinct canonical labels of ``kind``, in a column named after it."""
        kind_aliases = self.aliases.filter(col("kind") == kind)
        return kind_aliases.select(col("canonical").alias(kind)).distinct()


def spelling_status(raw: Column, canonical: Column) -> Column:
    """Classify a raw label as ``missing``, ``unknown``, ``canonical`` or ``alias``."""
    return (
        when(raw.isNull(), "missing")
        .when(canonical.isNull(), "unknown")
        .when(raw == canonical, "canonical")
        .otherwise("alias")
    )
