"""Rendering text templates from column values."""

from __future__ import annotations

from collections.abc import Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, when


def fill(template: str) -> Column:
    """Replace each ``{column}`` placeholder with its value; null if any value is null."""
    parts = []
    for literal, column, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if column:
            parts.append(col(column).cast("string"))
    return concat(*parts)


def render_selected_template(templates: Sequence[str], index: Column) -> Column:
    """Render the template at the zero-based ``index`` without evaluating the others."""
    return coalesce(
        *(when(index == i, fill(template)) for i, template in enumerate(templates))
    )
