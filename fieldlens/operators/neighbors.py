"""Approximate k-nearest-neighbor search for every vector, with linear cost per pass.

Each vector is keyed by the list of its nearest pivots (Esuli, 2012). Sorting by that key brings
similar vectors together, and each fixed-size block of the sorted order is searched independently.
Dense regions and duplicate vectors just fill more blocks, so they cause no skew. If recall on a
sample with known exact neighbors is too low, further passes draw new pivots and refine the result
by comparing each vector's neighbors with each other (NN-Descent; Dong, Charikar and Li, 2011).
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from fieldlens.operators.joins import lookup_join, union_by_name
from fieldlens.operators.matrices import (
    top_k_pairs,
    rebatch,
    top_k_indices,
    normalize_rows,
    as_normalized_matrix,
)
from fieldlens.operators.ranking import top_k_hits, top_k
from fieldlens.operators.sizing import (
    get_shuffle_partitions,
    spread,
    estimate_partitions,
)
from fieldlens.operators.vector_index import sample_vectors, exact_search
from fieldlens.sources.scratch import materialize

# A sort key packs the pivot set index, followed by one byte for each of the nearest pivots.
_N_PIVOTS = 256
_N_NEAREST_PIVOTS = 7
_ORDERS_PER_PASS = 3
_RECALL_SAMPLE_SIZE = 256
# Minimum candidates kept between passes. Keeping more than k helps to find closer neighbors.
_MIN_CANDIDATES = 8
_NEIGHBORHOOD_BATCH_SIZE = 1_024

log = logging.getLogger(__name__)


def nearest_neighbors(
    vectors: DataFrame,
    k: int,
    tolerance: float,
    target_recall: float = 0.96,
    block_size: int = 1_024,
    max_passes: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Return ``k`` neighbors per ``id`` (as ``query_id``), with ``hit_rank`` and exact ``cosine``.

    The search stops once a fraction ``target_recall`` of the sampled queries' hits are within
    ``tolerance`` of the exact neighbor at the same rank, or with a warning after ``max_passes``.
    """
    vectors = materialize(spread(vectors, "id"))
    spark = vectors.sparkSession
    n_vectors = vectors.count()
    n_partitions = max(1, min(n_vectors // block_size, get_shuffle_partitions(spark)))
    ground_truth = _sample_exact_neighbors(vectors, k, seed)
    n_candidates = max(k, _MIN_CANDIDATES)
    graph = None
    for pass_number in range(1, max_passes + 1):
        pairs = _search_blocks(
            vectors, n_candidates, block_size, n_partitions, seed + pass_number
        )
        n_searches = _ORDERS_PER_PASS
        if graph is not None:
            pairs = union_by_name(
                [
                    pairs,
                    graph.drop("hit_rank"),
                    _search_neighborhoods(vectors, graph, n_candidates),
                ]
            )
            n_searches += 1 + 2 * n_candidates
        n_tasks = estimate_partitions(
            spark, n_vectors * n_searches * (n_candidates + 1)
        )
        graph = materialize(
            _rank_neighbors(pairs.repartition(n_tasks, "query_id"), n_candidates)
        )
        nearest = graph.filter(col("hit_rank") <= k)
        if (
            recall := _estimate_recall(nearest, ground_truth, tolerance)
        ) >= target_recall:
            break
    else:
        log.warning("only %.0f%% of neighbours are within tolerance", 100 * recall)
    return nearest


def _search_neighborhoods(vectors: DataFrame, graph: DataFrame, k: int) -> DataFrame:
    """Find the top pairs among each vector's ``k`` neighbors and ``k`` reverse neighbors."""
    reverse_neighbors = top_k(graph, ["id"], [desc("cosine"), "query_id"], k, "place")
    members = (
        graph.select("query_id", "id")
        .union(reverse_neighbors.select("id", "query_id"))
        .distinct()
    )
    neighborhoods = (
        lookup_join(members, vectors, "id", "inner", "query_id")
        .groupBy("query_id")
        .agg(sort_array(collect_list(struct("id", "vector"))).alias("circle"))
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _NEIGHBORHOOD_BATCH_SIZE):
                yield _top_pairs_in_neighborhoods(
                    batch["circle"].slice(start, _NEIGHBORHOOD_BATCH_SIZE), k
                )

    return neighborhoods.mapInArrow(search, graph.drop("hit_rank").schema)


def _top_pairs_in_neighborhoods(neighborhoods: pa.Array, k: int) -> pa.RecordBatch:
    ids, vectors = pc.list_flatten(neighborhoods).flatten()
    sizes = pc.list_value_length(neighborhoods).to_numpy()
    is_member = np.arange(sizes.max()) < sizes[:, None]
    flat_indices = (np.cumsum(is_member) - 1).reshape(is_member.shape)
    points = as_normalized_matrix(vectors)[flat_indices]
    cosines = np.where(is_member[:, None], points @ points.transpose(0, 2, 1), -np.inf)[
        is_member
    ]
    columns = top_k_indices(cosines, k + 1)
    cosines = np.take_along_axis(cosines, columns, axis=1)
    neighbor_indices = np.repeat(flat_indices[:, 0], sizes)[:, None] + columns
    is_valid = np.isfinite(cosines)
    pairs = [
        ids.take(np.nonzero(is_valid)[0]),
        ids.take(neighbor_indices[is_valid]),
        cosines[is_valid],
    ]
    return pa.record_batch(pairs, names=["query_id", "id", "cosine"])


def _search_blocks(
    vectors: DataFrame, k: int, block_size: int, n_partitions: int, seed: int
) -> DataFrame:
    sampled_pivots = [
        row.vector
        for row in sample_vectors(vectors, _N_PIVOTS * _ORDERS_PER_PASS, seed)
    ]
    pivot_sets = [
        normalize_rows(np.array(sampled_pivots[start : start + _N_PIVOTS]))
        for start in range(0, len(sampled_pivots), _N_PIVOTS)
    ]

    def add_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_normalized_matrix(batch["vector"])
            for set_index, pivots in enumerate(pivot_sets):
                nearest = top_k_indices(points @ pivots.T, _N_NEAREST_PIVOTS)
                weights = (
                    _N_PIVOTS
                    ** np.arange(_N_NEAREST_PIVOTS - 1, -1, -1)[: nearest.shape[1]]
                )
                key = set_index * _N_PIVOTS**_N_NEAREST_PIVOTS + nearest @ weights
                yield batch.append_column("key", pa.array(key, pa.int64()))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_size):
            # Deduplicate, since a block that spans two pivot sets can contain a vector twice.
            _, unique_indices = np.unique(
                block["id"].dictionary_encode().indices, return_index=True
            )
            ids = block["id"].take(unique_indices)
            points = as_normalized_matrix(block["vector"])[unique_indices]
            yield top_k_pairs(points @ points.T, ids, ids, k + 1)

    id_type = dict(vectors.dtypes)["id"]
    return (
        vectors.mapInArrow(add_sort_keys, f"{vectors.schema.toDDL()}, key bigint")
        .repartitionByRange(n_partitions, "key", "id")
        .sortWithinPartitions("key", "id")
        .mapInArrow(search, f"query_id {id_type}, id {id_type}, cosine double")
    )


def _rank_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    non_self_pairs = pairs.filter(col("query_id") != col("id"))
    deduplicated = non_self_pairs.groupBy("query_id", "id").agg(
        F.max("cosine").alias("cosine")
    )
    return top_k_hits(deduplicated, "query_id", "id", "cosine", k)


def _sample_exact_neighbors(
    vectors: DataFrame, k: int, seed: int
) -> dict[tuple, float]:
    """Return the ground-truth cosine at each rank for a fixed-size sample of queries."""
    sample_queries = vectors.orderBy(xxhash64("id", lit(seed)), "id").limit(
        _RECALL_SAMPLE_SIZE
    )
    hits = exact_search(
        vectors, sample_queries.withColumnRenamed("id", "query_id"), k + 1
    )
    ranked = _rank_neighbors(hits, k).take(_RECALL_SAMPLE_SIZE * k)
    return {(hit.query_id, hit.hit_rank): hit.cosine for hit in ranked}


def _estimate_recall(
    neighbors: DataFrame, ground_truth: dict[tuple, float], tolerance: float
) -> float:
    if not ground_truth:
        return 1.0
    sample_ids = sorted({query_id for query_id, _ in ground_truth})
    hits = neighbors.filter(col("query_id").isin(sample_ids)).take(len(ground_truth))
    epsilon = max(tolerance, 1e-6)
    return sum(
        hit.cosine >= ground_truth[hit.query_id, hit.hit_rank] - epsilon for hit in hits
    ) / len(ground_truth)
