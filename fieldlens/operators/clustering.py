"""K-means clustering on the array column ``point``, with cluster quality metrics."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    coalesce,
    col,
    desc,
    get,
    greatest,
    lit,
    posexplode,
    stddev_pop,
    transform,
    try_divide,
    try_element_at,
    var_pop,
    when,
    zip_with,
)

from fieldlens.functions.arrays import bind_once, nested_literal
from fieldlens.functions.vectors import squared_distance
from fieldlens.operators.matrices import as_matrix
from fieldlens.session import run_concurrently

_N_INIT = 3
_POINTS_PER_TASK = (5_000, 500_000)
_MAX_ITERATIONS = 100
# Centers have converged when an update reduces the total squared distance by less than this ratio.
_CONVERGENCE_TOLERANCE = 2e-4
# Differences in mean distance below this are treated as floating-point noise.
_EPSILON = 1e-18


@dataclass(frozen=True)
class FeatureScaler:
    """Standardizes features to mean 0 and population variance 1. Constant features become 0."""

    means: list[float]
    factors: list[float]

    @classmethod
    def fit(cls, df: DataFrame, features: Column) -> FeatureScaler:
        """Compute the mean and scale factor of each element of ``features`` in one pass."""
        factor = when(F.min("col") < F.max("col"), 1 / stddev_pop("col")).otherwise(0.0)
        stats_df = (
            df.select(posexplode(features)).groupBy("pos").agg(avg("col"), factor)
        )
        stats = sorted(stats_df.collect())
        return cls([row[1] for row in stats], [row[2] for row in stats])

    def apply(self, features: Column) -> Column:
        """Return the standardized feature array."""
        means, factors = (
            nested_literal(values, "array<double>")
            for values in (self.means, self.factors)
        )
        return transform(features, lambda x, i: (x - get(means, i)) * get(factors, i))


def fit_centers(
    points_df: DataFrame, id_col: str, k: int, seed: int
) -> list[list[float]]:
    """Return ``k`` sorted centroids, or fewer if there are fewer than ``k`` distinct points.

    Centers are initialized from several k-means|| runs over all points, then refined with Lloyd
    iterations until convergence. While there are fewer than ``k``, the farthest point is added.
    """
    centers = _init_centers(points_df, id_col, k, seed)
    for _ in range(k + _MAX_ITERATIONS if centers else 0):
        assigned_df = with_nearest_center(points_df.select("point"), centers, "cluster")
        stats = ClusterStats.of(assigned_df, "cluster")
        squared_shifts = np.square(stats.centers - np.array(centers)[stats.groups]).sum(
            axis=1
        )
        centers = sorted(stats.centers)
        if len(centers) < k and (
            farthest_point := _find_farthest_point(points_df, id_col, centers)
        ):
            centers.append(farthest_point)
        elif (
            np.dot(
                stats.sizes,
                squared_shifts
                - _CONVERGENCE_TOLERANCE * np.array(stats.spreads)
                - _EPSILON,
            )
            <= 0
        ):
            break
    return centers


def with_nearest_center(
    points_df: DataFrame, centers: Sequence[Sequence[float]], output_col: str
) -> DataFrame:
    """Add ``output_col`` with the index of the center nearest to each ``point``."""
    center_matrix = np.array(centers)

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["point"])
            distances = [
                np.square(points - center).sum(axis=1) for center in center_matrix
            ]
            yield batch.append_column(
                output_col, pa.array(np.argmin(distances, axis=0), pa.int32())
            )

    return points_df.mapInArrow(
        assign_clusters, f"{points_df.schema.toDDL()}, {output_col} int"
    )


@dataclass(frozen=True)
class ClusterStats:
    """Size, centroid and total variance of each cluster. Null labels form their own cluster.

    The mean squared Euclidean distance from a point to a cluster's members equals its squared
    distance to the centroid plus the cluster's variance, so silhouettes need no pairwise distances.
    """

    label: str
    groups: list
    sizes: list[int]
    centers: list[list[float]]
    spreads: list[float]

    @classmethod
    def of(cls, points_df: DataFrame, label_col: str) -> ClusterStats:
        """Compute statistics in one pass by ``label_col``, a cluster ID or canonical label."""
        grouped = points_df.select(label_col, posexplode("point")).groupBy(
            label_col, "pos"
        )
        moments = grouped.agg(F.count("*"), avg("col"), var_pop("col")).collect()
        moments_by_cluster = defaultdict(list)
        for cluster, _, *feature_moments in sorted(moments, key=lambda row: row.pos):
            moments_by_cluster[cluster].append(feature_moments)
        matrices = [
            np.array(cluster_moments) for cluster_moments in moments_by_cluster.values()
        ]
        return cls(
            label_col,
            groups=list(moments_by_cluster),
            sizes=[int(matrix[0, 0]) for matrix in matrices],
            centers=[matrix[:, 1].tolist() for matrix in matrices],
            spreads=[float(matrix[:, 2].sum()) for matrix in matrices],
        )

    def center(self) -> Column:
        """Return the centroid of the row's cluster."""
        return self._own(self.centers, "array<double>")

    def distance(self) -> Column:
        """Return the squared distance from ``point`` to its cluster's centroid."""
        return squared_distance(col("point"), self.center())

    def silhouette(self) -> Column:
        """Return the silhouette coefficient (-1 to 1), or null with fewer than two clusters."""
        if len(self.groups) < 2:
            return lit(None).cast("double")
        size = self._own(self.sizes, "bigint")
        variances = nested_literal(self.spreads, "array<double>")

        def score(mean_distances: Column) -> Column:
            intra_dist = try_divide(get(mean_distances, self._place()) * size, size - 1)
            inter_dist = array_min(
                F.filter(mean_distances, lambda _, i: i != self._place())
            )
            differs = F.abs(inter_dist - intra_dist) > _EPSILON
            return when(
                differs, (inter_dist - intra_dist) / greatest(intra_dist, inter_dist)
            ).otherwise(0.0)

        return bind_once(
            zip_with(
                _squared_distances_to_centers(self.centers),
                variances,
                lambda a, b: a + b,
            ),
            score,
        )

    def _place(self) -> Column:
        index_by_cluster = {
            str(cluster): i
            for i, cluster in enumerate(self.groups)
            if cluster is not None
        }
        index = try_element_at(
            nested_literal(index_by_cluster, "map<string,int>"),
            col(self.label).cast("string"),
        )
        return (
            coalesce(index, lit(self.groups.index(None)))
            if None in self.groups
            else index
        )

    def _own(self, values: list, data_type: str) -> Column:
        return get(nested_literal(values, f"array<{data_type}>"), self._place())


def _squared_distances_to_centers(centers: Sequence[Sequence[float]]) -> Column:
    centers_literal = nested_literal(centers, "array<array<double>>")
    return bind_once(
        col("point"),
        lambda point: transform(centers_literal, lambda c: squared_distance(point, c)),
    )


def _init_centers(
    points_df: DataFrame, id_col: str, k: int, seed: int
) -> list[list[float]]:
    """Return the centers from the lowest-cost of several k-means|| runs over all points.

    Points are partitioned and sorted by ID so that results are reproducible for a given seed.
    """
    spark = points_df.sparkSession
    count = points_df.count()
    if not count:
        return []
    max_partitions, min_partitions = (
        math.ceil(count / size) for size in _POINTS_PER_TASK
    )
    n_partitions = max(
        min_partitions, min(max_partitions, spark.sparkContext.defaultParallelism)
    )
    partitioned_df = points_df.repartition(n_partitions, id_col).sortWithinPartitions(
        id_col
    )
    features_df = partitioned_df.select(array_to_vector("point").alias("features"))
    estimators = [
        KMeans(k=k, seed=seed + i, maxIter=30, tol=0.02) for i in range(_N_INIT)
    ]
    # The runs share one cache. persist() keeps lineage, so partitions lost with an executor are
    # recomputed.
    features_df.persist()
    try:
        models = run_concurrently(
            spark, *(partial(estimator.fit, features_df) for estimator in estimators)
        )
    finally:
        features_df.unpersist()
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return np.array(best_model.clusterCenters()).tolist()


def _find_farthest_point(
    points_df: DataFrame, id_col: str, centers: list
) -> list[float] | None:
    """Return the point farthest from its nearest center, or None if every point is on a center."""
    min_distance = array_min(_squared_distances_to_centers(centers)).alias("gap")
    farthest_row = (
        points_df.select("point", min_distance, id_col)
        .orderBy(desc("gap"), id_col)
        .first()
    )
    return farthest_row.point if farthest_row.gap > _EPSILON else None
