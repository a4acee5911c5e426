"""Batch cosine similarity search: exact, or approximate with an inverted file (IVF) index.

Vectors have the columns ``id`` and ``vector``; queries have ``query_id`` and ``vector``. Hits have
``query_id``, ``hit_rank``, ``id`` and the exact ``cosine``. Scoring is a matrix multiplication per
Arrow batch, and each task emits only the top-k hits of each batch.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fieldlens.functions.vectors import mean_vector
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.matrices import (
    top_k_pairs,
    top_k_indices,
    to_list_column,
    normalize_rows,
    as_normalized_matrix,
)
from fieldlens.operators.ranking import top_k_hits
from fieldlens.operators.sizing import collect_if_small, spread
from fieldlens.sources.scratch import materialize

# Up to this many queries are broadcast. Larger sets are scored in tiles of this many rows per side.
TILE_SIZE = 20_000
MAX_CELLS = 16_384

_QUERY_BATCH_SIZE = 256
_CALIBRATION_QUERIES = 64


def exact_search(
    vectors_df: DataFrame, queries_df: DataFrame, k: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Return the ``k`` vectors with the highest cosine similarity to each query."""
    single_cell_df = vectors_df.withColumn("cell", lit(0))
    return _search_cells(
        single_cell_df, queries_df.withColumn("cells", lit([0])), k, tile
    )


def sample_vectors(vectors_df: DataFrame, count: int, seed: int) -> list[Row]:
    """Sample up to ``count`` rows by id hash, so the result does not depend on partitioning."""
    return vectors_df.orderBy(xxhash64("id", lit(seed)), "id").take(count)


@dataclass(frozen=True)
class VectorIndex:
    """An IVF index of vectors grouped by nearest centroid; a query scans ``n_probes`` cells."""

    members: DataFrame
    centroids: np.ndarray
    n_probes: int

    @classmethod
    def build(
        cls, vectors_df: DataFrame, k: int, recall: float = 0.98, seed: int = 0
    ) -> VectorIndex:
        """Cluster the vectors into about sqrt(n) cells and calibrate how many a query must scan.

        ``n_probes`` is the number of cells that calibration queries need to reach the target
        ``recall`` on their exact top ``k``. Poorly clustered vectors therefore increase search
        time instead of reducing recall.
        """
        n_cells = min(math.isqrt(vectors_df.count()), MAX_CELLS)
        if not n_cells:
            return cls(vectors_df.withColumn("cell", lit(0)), np.zeros((0, 0)), 0)
        sampled_rows = sample_vectors(vectors_df, n_cells + _CALIBRATION_QUERIES, seed)
        samples = normalize_rows(np.array([row.vector for row in sampled_rows]))
        vectors_df = spread(vectors_df, "id")
        centroids = _update_centroids(vectors_df, samples[:n_cells])
        assigned_df = _with_nearest_cells(vectors_df, centroids, 1)
        members_df = materialize(
            assigned_df.select("id", "vector", col("cells")[0].alias("cell"))
        )
        return cls(
            members_df,
            centroids,
            _estimate_n_probes(members_df, centroids, samples, k, recall),
        )

    def search(self, queries_df: DataFrame, k: int, tile: int = TILE_SIZE) -> DataFrame:
        """Return the top ``k`` vectors for each query from its ``n_probes`` nearest cells."""
        if not len(self.centroids):
            return exact_search(self.members, queries_df, k)
        routed_df = _with_nearest_cells(queries_df, self.centroids, self.n_probes)
        return _search_cells(self.members, routed_df, k, tile)


def _with_nearest_cells(df: DataFrame, centroids: np.ndarray, count: int) -> DataFrame:
    """Add ``cells``: the indices of the ``count`` centroids nearest to each row's vector."""
    centroids_bc = df.sparkSession.sparkContext.broadcast(centroids)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                chunk = batch.slice(start, _QUERY_BATCH_SIZE)
                cells = top_k_indices(
                    as_normalized_matrix(chunk["vector"]) @ centroids_bc.value.T, count
                )
                yield chunk.append_column(
                    "cells", to_list_column(cells.astype(np.int32))
                )

    return df.mapInArrow(assign_cells, f"{df.schema.toDDL()}, cells array<int>")


def _update_centroids(vectors_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration to balance cells that were initialized from arbitrary vectors."""
    cell = col("cells")[0].alias("cell")
    mean = mean_vector("vector", centroids.shape[1]).alias("mean")
    means = (
        _with_nearest_cells(vectors_df, centroids, 1)
        .groupBy(cell)
        .agg(mean)
        .orderBy("cell")
        .take(len(centroids))
    )
    return normalize_rows(np.array([row.mean for row in means]))


def _estimate_n_probes(
    members_df: DataFrame,
    centroids: np.ndarray,
    samples: np.ndarray,
    k: int,
    recall: float,
) -> int:
    # Real queries lie between the indexed vectors, so each calibration query interpolates two.
    endpoints = samples[-_CALIBRATION_QUERIES:]
    query_vectors = normalize_rows(endpoints + 0.9 * np.roll(endpoints, 1, axis=0))
    queries = [
        Row(query_id=i, vector=vector, cells=[0])
        for i, vector in enumerate(query_vectors)
    ]
    single_cell_df = members_df.withColumn("cell", lit(0))
    hits_df = top_k_hits(
        _broadcast_search(single_cell_df, queries, "bigint", k),
        "query_id",
        "id",
        "cosine",
        k,
    )
    hit_cells = (
        members_df.join(broadcast(hits_df), "id")
        .select("query_id", "cell")
        .take(len(query_vectors) * k)
    )
    cell_ranks = (
        np.argsort(np.argsort(-query_vectors @ centroids.T, axis=1), axis=1) + 1
    )
    return math.ceil(
        np.quantile(
            [cell_ranks[query_id, cell] for query_id, cell in hit_cells], recall
        )
    )


def _search_cells(
    members_df: DataFrame, queries_df: DataFrame, k: int, tile: int
) -> DataFrame:
    id_type = dict(queries_df.dtypes)["query_id"]
    query_rows = collect_if_small(queries_df, tile)
    if query_rows is None:
        hits_df = _tiled_search(members_df, queries_df, id_type, k, tile)
    else:
        hits_df = _broadcast_search(members_df, query_rows, id_type, k)
    return top_k_hits(hits_df, "query_id", "id", "cosine", k)


def _broadcast_search(
    members_df: DataFrame, queries: Sequence[Row], id_type: str, k: int
) -> DataFrame:
    """Broadcast a small query set so that the vectors are scanned once and never shuffled."""
    indices_by_cell = defaultdict(list)
    for index, query in enumerate(queries):
        for cell in query.cells:
            indices_by_cell[cell].append(index)
    query_batch = pa.record_batch(
        {
            "query_id": [q.query_id for q in queries],
            "vector": [q.vector for q in queries],
        }
    )
    queries_bc = members_df.sparkSession.sparkContext.broadcast(
        (query_batch, dict(indices_by_cell))
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        all_queries, query_indices = queries_bc.value
        for batch in batches:
            cells = batch["cell"].to_numpy()
            for cell in np.unique(cells):
                yield from _score_batches(
                    all_queries.take(query_indices[cell]),
                    batch.filter(cells == cell),
                    k,
                )

    candidates_df = members_df.filter(col("cell").isin(list(indices_by_cell))).select(
        "id", "vector", "cell"
    )
    widened_id_type = "string" if id_type == "string" else "bigint"
    hits_df = candidates_df.mapInArrow(
        score_partition, _hit_schema(members_df, widened_id_type)
    )
    return hits_df.withColumn("query_id", col("query_id").cast(id_type))


def _tiled_search(
    members_df: DataFrame, queries_df: DataFrame, id_type: str, k: int, tile: int
) -> DataFrame:
    """Score a large query set by cogrouping queries and vectors into tiles of bounded size."""
    probes_df = materialize(
        queries_df.select("query_id", "vector", explode("cells").alias("cell"))
    )
    n_shards = ceil(F.count("*") / tile)
    grid_df = materialize(
        probes_df.groupBy("cell")
        .agg(n_shards.alias("n_rows"))
        .join(members_df.groupBy("cell").agg(n_shards.alias("n_columns")), "cell")
    )

    def group_by_tile(
        df: DataFrame, row_id: str, shard_axis: str, replica_axis: str
    ) -> GroupedData:
        sharded_df = lookup_join(df, grid_df, "cell", "inner", row_id).select(
            row_id,
            "vector",
            "cell",
            pmod(xxhash64(row_id), f"n_{shard_axis}s").alias(shard_axis),
            explode(sequence(lit(0), col(f"n_{replica_axis}s") - 1)).alias(
                replica_axis
            ),
        )
        return sharded_df.groupBy("cell", "row", "column")

    def score_tile(queries: pa.Table, members: pa.Table) -> pa.Table:
        pairs = zip(
            queries.combine_chunks().to_batches(), members.combine_chunks().to_batches()
        )
        schema = [
            queries.field("query_id"),
            members.field("id"),
            pa.field("cosine", pa.float64()),
        ]
        hits = [
            batch.cast(pa.schema(schema))
            for pair in pairs
            for batch in _score_batches(*pair, k)
        ]
        return pa.Table.from_batches(hits, pa.schema(schema))

    query_tiles = group_by_tile(probes_df, "query_id", "row", "column")
    member_tiles = group_by_tile(members_df, "id", "column", "row")
    return query_tiles.cogroup(member_tiles).applyInArrow(
        score_tile, _hit_schema(members_df, id_type)
    )


def _score_batches(
    queries: pa.RecordBatch, members: pa.RecordBatch, k: int
) -> Iterator[pa.RecordBatch]:
    if not len(members):
        return
    member_matrix = as_normalized_matrix(members["vector"])
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        chunk = queries.slice(start, _QUERY_BATCH_SIZE)
        yield top_k_pairs(
            as_normalized_matrix(chunk["vector"]) @ member_matrix.T,
            chunk["query_id"],
            members["id"],
            k,
        )


def _hit_schema(members_df: DataFrame, id_type: str) -> str:
    return f"query_id {id_type}, id {dict(members_df.dtypes)['id']}, cosine double"
