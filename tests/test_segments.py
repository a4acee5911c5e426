"""Test features, clustering and cluster metrics against brute-force NumPy implementations."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, when

from fieldlens.operators.clustering import ClusterStats, fit_centers
from fieldlens.plans import segments
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.segments.grouping import assign_segments
from fieldlens.sources.lake import Lake
from tests.support import (
    assert_same_rows,
    query,
    make_records,
    collect_sorted_tuples,
    load_normalized_embeddings,
    write_sources,
)


def squared_distances(points, other_points):
    return ((points[:, None, :] - other_points[None, :, :]) ** 2).sum(axis=2)


def standardize(features):
    features = np.array(features, dtype=float)
    has_variance = np.ptp(features, axis=0) > 0
    return (
        (features - features.mean(axis=0))
        * has_variance
        / np.where(has_variance, features.std(axis=0), 1)
    )


def best_kmeans_cost(points, k):
    """Return the lowest within-cluster sum of squares over ten converged k-means++ runs."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < k:
            min_distances = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, rng.choice(points, p=min_distances / min_distances.sum())]
            )
        prev_labels, labels = None, squared_distances(points, centers).argmin(axis=1)
        while not np.array_equal(prev_labels, labels):
            centers = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
            prev_labels, labels = labels, squared_distances(points, centers).argmin(
                axis=1
            )
        costs.append(squared_distances(points, centers).min(axis=1).sum())
    return min(costs)


def silhouette_scores(points, labels):
    distances = squared_distances(points, points)
    scores = []
    for i, label in enumerate(labels):
        in_cluster = labels == label
        a = distances[i, in_cluster].sum() / max(in_cluster.sum() - 1, 1)
        b = min(distances[i, labels == other].mean() for other in set(labels) - {label})
        scores.append(0.0 if in_cluster.sum() == 1 or a == b else (b - a) / max(a, b))
    return np.array(scores)


def assert_good_clustering(result_df, points_by_id, k, max_cost_ratio):
    rows = sorted(result_df.collect())
    assert [row[0] for row in rows] == sorted(points_by_id)
    points = np.array([points_by_id[row[0]] for row in rows])
    labels, distances = (np.array([row[i] for row in rows]) for i in (1, 2))
    assert set(labels) == set(range(k))
    centroid_distances = squared_distances(
        points, np.array([points[labels == j].mean(axis=0) for j in range(k)])
    )
    assert np.allclose(distances, centroid_distances[np.arange(len(rows)), labels])
    assert np.mean(centroid_distances.argmin(axis=1) == labels) >= 0.97
    assert distances.sum() <= max_cost_ratio * best_kmeans_cost(points, k)
    return points, labels


def load_behaviour_features(source_dir):
    rows = query(
        source_dir,
        """
        SELECT hcp_id, DATE '2026-06-30' - max(prescription_date) AS recency, count(*) AS n,
            list(product) AS products, list(quantity) AS quantities
        FROM accepted WHERE prescription_date <= DATE '2026-06-30' GROUP BY hcp_id
        """,
    )
    products = sorted(
        {product for row in rows for product in row["products"] if product}
    )
    features = []
    for row in rows:
        prescriptions, volume = list(zip(row["products"], row["quantities"])), sum(
            row["quantities"]
        )
        shares = [
            sum(q for p, q in prescriptions if p == product) / volume
            for product in products
        ]
        features.append([row["recency"], np.log(row["n"]), np.log(volume), *shares])
    return dict(zip((row["hcp_id"] for row in rows), standardize(features)))


@pytest.mark.parametrize("source", ["small_dir", "medium_dir", "awkward_dir"])
def test_segments_meet_clustering_quality_bounds_and_are_stored(
    spark, request, source, output_dir
):
    source_dir = request.getfixturevalue(source)
    lake = Lake(spark, output_dir)
    result_df = segments.segment_prescribers(spark, source_dir, output_dir)
    points, labels = assert_good_clustering(
        result_df, load_behaviour_features(source_dir), 5, 1.2
    )
    scores = silhouette_scores(points, labels)
    assert_same_rows(
        collect_sorted_tuples(
            lake["analytics.segments"].read(), "segment", "n_prescribers", "silhouette"
        ),
        [
            (j, int(sum(labels == j)), float(scores[labels == j].mean()))
            for j in range(5)
        ],
    )
    rescored_df = assign_segments(Commercial(spark, source_dir), lake)
    assert collect_sorted_tuples(rescored_df) == collect_sorted_tuples(
        result_df, "hcp_id", "segment"
    )


def test_segmentation_is_deterministic_for_a_fixed_seed(spark, small_dir):
    first_df, second_df = (
        segments.segment_prescribers(spark, small_dir) for _ in range(2)
    )
    assert_same_rows(first_df.collect(), second_df.collect())


@pytest.mark.parametrize("source", ["small_dir", "medium_dir", "awkward_dir"])
def test_topics_meet_clustering_quality_bounds_and_are_stored(
    spark, request, source, output_dir
):
    source_dir = request.getfixturevalue(source)
    result_df = segments.cluster_note_topics(spark, source_dir, output_dir)
    points, labels = assert_good_clustering(
        result_df, load_normalized_embeddings(source_dir, "note_vectors"), 14, 1.25
    )
    for topic, size, center in (
        Lake(spark, output_dir)["analytics.note_topics"].read().collect()
    ):
        assert size == sum(labels == topic) and np.allclose(
            center, points[labels == topic].mean(axis=0)
        )


@pytest.mark.parametrize("n_different", [1, 3, 14])
def test_each_distinct_point_gets_a_topic_despite_many_duplicates(
    spark, tmp_path, n_different
):
    offsets = [0.0] * 300 + [2.0**-n for n in range(n_different - 1)]
    vectors = [
        {"note_id": str(i), "embedding": [1.0] * 31 + [x]}
        for i, x in enumerate(offsets)
    ]
    result_df = segments.cluster_note_topics(
        spark, write_sources(tmp_path, note_vectors=vectors)
    )
    assert {row.topic for row in result_df.collect()} == set(range(n_different))


def test_clustering_handles_empty_input(spark, empty_dir):
    assert segments.segment_prescribers(spark, empty_dir).isEmpty()
    assert segments.cluster_note_topics(spark, empty_dir).isEmpty()
    assert segments.evaluate_segments(spark, empty_dir).isEmpty()


@pytest.mark.parametrize("source", ["medium_dir", "awkward_dir"])
def test_segment_scores_match_pairwise_reference(spark, request, source):
    source_dir = request.getfixturevalue(source)
    rows = query(
        source_dir,
        """
        SELECT targeting_tier AS tier, priority, [
            DATE '2026-06-30' - max(prescription_date), count(*), sum(quantity)::BIGINT
        ] AS features
        FROM targeting JOIN prescriptions USING (hcp_id)
        WHERE quantity > 0 AND prescription_date <= DATE '2026-06-30'
        GROUP BY hcp_id, targeting_tier, priority
        """,
    )
    features = np.array([row["features"] for row in rows], dtype=float)
    points, expected = standardize(features), []
    for segmentation in ("tier", "priority"):
        labels = np.array([row[segmentation] or "" for row in rows])
        scores = silhouette_scores(points, labels)
        for label in set(labels.tolist()):
            mask = labels == label
            stats = [
                *features[mask].mean(axis=0),
                points[mask].var(axis=0).sum(),
                scores[mask].mean(),
            ]
            expected.append(
                (segmentation, label or None, int(mask.sum()), *map(float, stats))
            )
    assert_same_rows(segments.evaluate_segments(spark, source_dir).collect(), expected)


def test_silhouette_is_null_for_single_segment_and_zero_for_identical_segments(
    spark, tmp_path
):
    source_dir = write_sources(
        tmp_path,
        label_aliases=make_records(
            "kind spelling canonical", *[("tier", t, t) for t in "abc"]
        ),
        hcp_targeting=[
            {"hcp_id": str(n), "hcp_tier": tier} for n, tier in enumerate("aaabbbbc")
        ],
        prescriptions=[
            {
                "prescription_id": str(n),
                "hcp_id": str(n),
                "quantity": 3 if n < 7 else 10,
            }
            for n in range(8)
        ],
    )
    scores = collect_sorted_tuples(
        segments.evaluate_segments(spark, source_dir), "segment", "silhouette"
    )
    assert scores == [("a", 0.0), ("b", 0.0), ("c", 0.0), (None, None)]


def test_stored_features_include_product_shares_and_exclude_pii(
    spark, awkward_dir, output_dir
):
    segments.prescriber_features(spark, awkward_dir, output_dir)
    features_df = Lake(spark, output_dir)["analytics.prescriber_features"].read()
    assert not {"email", "hcp_full_name"} & set(features_df.columns)
    for row in features_df.collect():
        assert sorted(row.shares) == ["Alfa", "BetaMax", "Two Words", "Unsold"]
        assert max(row.shares.values()) == pytest.approx(row.top_share or 0)


def test_features_and_segments_with_over_a_thousand_products(
    spark, tmp_path, output_dir
):
    source_dir = write_sources(
        tmp_path,
        label_aliases=make_records(
            "kind spelling canonical",
            *[("product", f"p{n}", f"P{n}") for n in range(1_001)],
        ),
        hcp_master=[{"hcp_id": str(n)} for n in range(20)],
        prescriptions=make_records(
            "prescription_id hcp_id product quantity",
            *[(str(n), str(n % 20), f"p{1_000 - n % 5}", 1 + n) for n in range(40)],
        ),
    )
    segments.prescriber_features(spark, source_dir, output_dir)
    first_row = min(
        Lake(spark, output_dir)["analytics.prescriber_features"].read().collect()
    )
    assert (len(first_row.shares), first_row.shares["P1000"]) == (1_001, 1.0)
    result_df = segments.segment_prescribers(spark, source_dir)
    assert_good_clustering(result_df, load_behaviour_features(source_dir), 5, 1.2)


def test_clustering_finds_rare_outliers_in_large_dataset(spark):
    inlier = array((col("id") % 2).cast("double"), col("id") % 7 / 100)
    point = when(col("id") < 2, array(1e4 * (col("id") + 1), lit(0.0))).otherwise(
        inlier
    )
    centers = fit_centers(
        spark.range(120_000).withColumn("point", point), "id", k=4, seed=1
    )
    assert np.allclose(centers, [[0, 0.03], [1, 0.03], [1e4, 0], [2e4, 0]], atol=1e-4)


def test_cluster_stats_supports_high_cardinality_labels(spark):
    points_df = spark.range(20_002).selectExpr(
        "id div 2 AS label", "array(double(id)) AS point"
    )
    stats = ClusterStats.of(points_df, "label")
    assert (stats.sizes, stats.spreads) == ([2] * 10_001, [0.25] * 10_001)
