"""Exact top-k entities by total, for many periods at once.

Joining periods to entities would produce a row for every pair. Instead, the entities of each
ranking group (``contest``) are hashed into buckets (``heat``) of bounded size. Each bucket is
evaluated against all periods using a matrix of prefix sums, and emits only its top k per period.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, xxhash64

from fieldlens.operators.ranking import top_k

_RANKING_PARTITION_KEYS = ["contest", "heat"]
_OPEN_START = np.iinfo(np.int32).min
# Approximate number of entity-period totals held in memory at a time.
_BATCH_SIZE = 250_000


def period_leaders(
    amounts: DataFrame,
    periods: DataFrame,
    entity_cols: Sequence[str],
    measure_cols: Sequence[str],
    k: int,
    n_buckets: int,
) -> DataFrame:
    """Return the top ``k`` entities per ``request`` in ``periods``, with ``total`` and ``place``.

    ``amounts`` has a ``contest``, the ``entity_cols``, a ``day`` number and the ``measure_cols``.
    ``periods`` has each request's ``contest``, the index of the measure to sum (``part``), an
    exclusive start day (``before``, null if unbounded) and an inclusive end day (``through``).
    Only entities with a row in the period are ranked. Ties are broken by ``entity_cols``, with
    nulls first.
    """

    def group_by_bucket(df: DataFrame, *columns: str) -> GroupedData:
        # Re-alias the columns to avoid ambiguous references if both sides derive from one table.
        aliased = df.select(*_RANKING_PARTITION_KEYS, *columns).toDF(
            *_RANKING_PARTITION_KEYS, *columns
        )
        return aliased.repartition(n_buckets, *_RANKING_PARTITION_KEYS).groupBy(
            _RANKING_PARTITION_KEYS
        )

    def rank_bucket(rows: pa.Table, requests: pa.Table) -> pa.Table:
        request_indices, row_indices, totals = _top_k_per_request(
            rows, requests, entity_cols, measure_cols, k
        )
        top_entities = (
            rows.select(list(entity_cols))
            .take(row_indices)
            .append_column("total", pa.array(totals))
        )
        return top_entities.append_column(
            "request", requests["request"].take(request_indices)
        )

    bucket = pmod(xxhash64(*entity_cols), lit(n_buckets)).cast("int")
    amounts = amounts.withColumns(
        {"heat": bucket, **{c: col(c).cast("double") for c in measure_cols}}
    )
    all_buckets = explode(sequence(lit(0), lit(n_buckets - 1)))
    periods = periods.dropna(subset="through").withColumn("heat", all_buckets)
    schema = (
        amounts.select(*entity_cols)
        .schema.add("total", "double")
        .add("request", "string")
    )
    candidates = (
        group_by_bucket(amounts, *entity_cols, "day", *measure_cols)
        .cogroup(group_by_bucket(periods, "request", "part", "before", "through"))
        .applyInArrow(rank_bucket, schema)
    )
    return top_k(candidates, ["request"], [desc("total"), *entity_cols], k, "place")


def _top_k_per_request(
    rows: pa.Table,
    requests: pa.Table,
    entity_cols: Sequence[str],
    measure_cols: Sequence[str],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one bucket's top ``k`` per request as (request indices, row indices, totals)."""
    if not (len(rows) and len(requests) and k > 0):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    codes = np.array([_ranks(rows[name]) for name in reversed(entity_cols)])
    order = np.lexsort(codes)
    is_first = np.diff(codes[:, order], prepend=-1).any(axis=0)
    entity_ids = np.cumsum(is_first) - 1
    first_rows = order[is_first]

    bounds = [
        requests[bound].fill_null(_OPEN_START).to_numpy()
        for bound in ("before", "through")
    ]
    edges = np.unique(bounds)
    measure_indices = requests["part"].to_numpy()
    before, through = np.searchsorted(edges, bounds)
    day_bins = np.searchsorted(edges, rows["day"].to_numpy()[order])
    weights = [
        *(rows[name].fill_null(0).to_numpy()[order] for name in measure_cols),
        np.ones(len(rows)),
    ]

    top_totals, top_rows = np.empty((len(requests), 0)), np.empty(
        (len(requests), 0), int
    )
    step = max(k, _BATCH_SIZE // len(requests))
    for start in range(0, len(first_rows), step):
        block = first_rows[start : start + step]
        span = np.searchsorted(entity_ids, [start, start + step])
        row_slice, shape = slice(*span), (len(edges) + 1, len(block))
        flat_indices = day_bins[row_slice] * len(block) + entity_ids[row_slice] - start
        sums = [
            np.bincount(flat_indices, weight[row_slice], np.prod(shape)).reshape(shape)
            for weight in weights
        ]
        prefix_sums = np.cumsum(sums, axis=1)
        totals = (
            prefix_sums[measure_indices, through] - prefix_sums[measure_indices, before]
        )
        totals[prefix_sums[-1, through] <= prefix_sums[-1, before]] = -np.inf
        top_totals = np.hstack([top_totals, totals])
        top_rows = np.hstack([top_rows, np.broadcast_to(block, totals.shape)])
        mask = _top_k_mask(top_totals, min(k, top_totals.shape[1]))
        top_totals, top_rows = (
            matrix[mask].reshape(len(requests), -1) for matrix in (top_totals, top_rows)
        )
    is_valid = top_totals > -np.inf
    return np.nonzero(is_valid)[0], top_rows[is_valid], top_totals[is_valid]


def _ranks(values: pa.ChunkedArray) -> np.ndarray:
    """Encode values as order-preserving integers, with 0 for null."""
    encoded = values.combine_chunks().dictionary_encode()
    return (
        pc.rank(encoded.dictionary)
        .take(encoded.indices)
        .fill_null(0)
        .to_numpy()
        .astype(np.int64)
    )


def _top_k_mask(values: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` largest values in each row, breaking ties by lowest index."""
    threshold = np.partition(values, -k, axis=1)[:, [-k]]
    above = values > threshold
    tied = values == threshold
    return above | (
        tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
