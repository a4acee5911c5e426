"""Merge-on-read keyed tables whose upsert cost scales with the batch size, not the table size."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, lit

from fieldlens.operators.ranking import first_row_per_group
from fieldlens.operators.sizing import fits_broadcast, input_bytes
from fieldlens.sources.lake import Table

_MAX_REVISIONS = 256


class KeyedTable:
    """A merge-on-read table with one row per ``key``.

    Each batch of changes is appended as a numbered ``revision``. On read, ``reduce`` merges each
    key's rows into one; by default it keeps the latest revision. The table is compacted once the
    appended revisions exceed the fraction ``rewrite_at`` of the base data's size.
    """

    def __init__(
        self,
        table: Table,
        key: str,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
        rewrite_at: float = 0.25,
    ):
        self.table = table
        self.key = key
        self.reduce = reduce or (
            lambda df: first_row_per_group(df, [key], [desc("revision")])
        )
        self.rewrite_at = rewrite_at

    def read(self) -> DataFrame:
        """Return the current rows. Unchanged rows skip the shuffle if changes fit a broadcast."""
        base_df, changes_df = self.table.read_split()
        if not self.table.mark("revision"):
            return base_df.drop("revision")
        columns = base_df.drop("revision").columns
        if not fits_broadcast(changes_df):
            return self.reduce(base_df.union(changes_df)).select(columns)
        changed_keys_df = broadcast(changes_df.select(self.key))
        merged_df = self.reduce(
            base_df.join(changed_keys_df, self.key, "left_semi").unionByName(changes_df)
        )
        unchanged_df = base_df.join(changed_keys_df, self.key, "left_anti")
        return unchanged_df.select(columns).union(merged_df.select(columns))

    def replace(self, df: DataFrame, **marks: Any) -> None:
        """Overwrite the table with ``df``, which must have one row per key."""
        self.table.replace(df.withColumn("revision", lit(0)), revision=0, **marks)

    def merge(self, changes_df: DataFrame, **marks: Any) -> None:
        """Upsert ``changes_df``, which must have one row per key, creating the table if needed."""
        if not self.table.exists():
            self.replace(changes_df, **marks)
            return
        revision = self.table.mark("revision") + 1
        self.table.append(
            changes_df.withColumn("revision", lit(revision)), revision=revision, **marks
        )
        base_bytes, change_bytes = map(input_bytes, self.table.read_split())
        if change_bytes > self.rewrite_at * base_bytes or revision >= _MAX_REVISIONS:
            self.replace(self.read(), **marks)
