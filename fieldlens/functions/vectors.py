"""Double-precision vector arithmetic on array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    lit,
    size,
    sqrt,
    transform,
    try_divide,
    zip_with,
)

from fieldlens.functions.arrays import bind_once


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm, or null if any element is null."""
    return aggregate(vector.cast("array<double>"), lit(0.0), lambda acc, x: acc + x * x)


def squared_distance(left: Column, right: Column) -> Column:
    """Return the squared Euclidean distance."""
    return squared_norm(zip_with(left, right, lambda a, b: a - b))


def is_valid_vector(vector: Column, dim: int) -> Column:
    """Check whether a vector has exactly ``dim`` finite values, not all zero."""
    # Spark sorts NaN above infinity, so the upper bound rejects both.
    has_valid_norm = bind_once(
        squared_norm(vector), lambda n: (n > 0) & (n < float("inf"))
    )
    return (size(vector) == dim) & has_valid_norm


def l2_normalize(vector: Column) -> Column:
    """Scale the vector to unit length."""
    return bind_once(
        sqrt(squared_norm(vector)),
        lambda norm: transform(vector, lambda x: try_divide(x, norm)),
    )


def mean_vector(column: str, dim: int) -> Column:
    """Aggregate ``dim``-dimensional vectors into their element-wise mean."""
    return array(*(avg(col(column)[i]) for i in range(dim)))
