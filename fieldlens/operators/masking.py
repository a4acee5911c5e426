"""Role-based column masking."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from fieldlens.functions.pii import starred

Mask = Callable[[Column], Column]


@dataclass(frozen=True)
class MaskingPolicy:
    """Per-role masks for each protected column. Unlisted roles get the ``fallback`` mask."""

    columns: Mapping[str, Mapping[str, Mask]]
    fallback: Mask = starred

    def view(self, column: str, role: Column | str) -> Column:
        """Mask one protected column for ``role``, which is a role name or a column of names."""
        role_col = lit(role)
        masked = self.fallback(col(column))
        for role_name, mask in self.columns[column].items():
            masked = when(role_col == role_name, mask(col(column))).otherwise(masked)
        return masked

    def apply(self, df: DataFrame, role: Column | str) -> DataFrame:
        """Mask every protected column in ``df`` for ``role``."""
        protected_cols = [column for column in df.columns if column in self.columns]
        return df.withColumns(
            {column: self.view(column, role) for column in protected_cols}
        )
