"""Prescriber segmentation, note topic clustering and cluster quality evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, concat, count, datediff, lit, ln

from fieldlens.functions.arrays import nested_literal
from fieldlens.functions.vectors import l2_normalize
from fieldlens.operators.clustering import (
    ClusterStats,
    FeatureScaler,
    fit_centers,
    with_nearest_center,
)
from fieldlens.operators.joins import union_with_label
from fieldlens.operators.sizing import spread
from fieldlens.plans.commercial import AS_OF, Commercial
from fieldlens.plans.search.meaning import note_vectors
from fieldlens.plans.segments.features import (
    get_canonical_products,
    build_prescribing_features,
    product_shares,
)
from fieldlens.sources.lake import Lake
from fieldlens.sources.literals import single_row_df
from fieldlens.sources.scratch import materialize
from fieldlens.sources.tables import SourceReader


def segment_prescribers(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
    k: int = 5,
    seed: int = 7,
) -> DataFrame:
    """Cluster the active prescribers by recency, frequency, volume and product mix.

    Writes the scaler and centroids to ``analytics.segment_model`` for :func:`assign_segments`, and
    each segment's size, centroid, spread and silhouette score to ``analytics.segments``.
    """
    data = Commercial(spark, source_dir)
    products = get_canonical_products(data)
    feature_vector = _segment_features(products)
    features_df = materialize(
        data.of_known_prescribers(build_prescribing_features(data, as_of))
    )
    scaler = FeatureScaler.fit(features_df, feature_vector)
    points = features_df.select("hcp_id", scaler.apply(feature_vector).alias("point"))
    centers = fit_centers(points, "hcp_id", k, seed)

    assignments = materialize(with_nearest_center(points, centers, "segment"))
    cluster_stats = ClusterStats.of(assignments, "segment")
    model = single_row_df(
        spark,
        nested_literal(products, "array<string>").alias("products"),
        nested_literal(scaler.means, "array<double>").alias("means"),
        nested_literal(scaler.factors, "array<double>").alias("factors"),
        nested_literal(centers, "array<array<double>>").alias("centers"),
    )
    summary = assignments.groupBy("segment").agg(
        count("*").alias("n_prescribers"),
        cluster_stats.center().alias("center"),
        avg(cluster_stats.distance()).alias("spread"),
        avg(cluster_stats.silhouette()).alias("silhouette"),
    )
    outputs = {"analytics.segment_model": model, "analytics.segments": summary}
    Lake(spark, output_dir).replace_all(outputs)
    return assignments.select(
        "hcp_id", "segment", cluster_stats.distance().alias("distance")
    )


def assign_segments(data: Commercial, lake: Lake, as_of: date = AS_OF) -> DataFrame:
    """Assign prescribers, including new ones, to the saved model's segments without refitting."""
    model = lake["analytics.segment_model"].read().first()
    scaled_vector = FeatureScaler(model.means, model.factors).apply(
        _segment_features(model.products)
    )
    features_df = data.of_known_prescribers(build_prescribing_features(data, as_of))
    points = features_df.select("hcp_id", scaled_vector.alias("point"))
    return with_nearest_center(points, model.centers, "segment").drop("point")


def evaluate_segments(
    spark: SparkSession, source_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure how well targeting tiers and priorities separate prescribing behaviour."""
    data = Commercial(spark, source_dir)
    activity = (
        data.dispensed.filter(col("prescription_date") <= as_of)
        .groupBy("hcp_id")
        .agg(
            datediff(lit(as_of), F.max("prescription_date")).alias("recency"),
            count("*").alias("prescriptions"),
            F.sum("quantity").alias("volume"),
        )
    )
    feature_cols = ["recency", "prescriptions", "volume"]
    feature_vector = array(*feature_cols).cast("array<double>")
    label_cols = {"tier": "targeting_tier", "priority": "priority"}
    labeled_df = materialize(
        data.targeting.join(activity, "hcp_id").select(
            *label_cols.values(), *feature_cols
        )
    )
    points = labeled_df.withColumn(
        "point", FeatureScaler.fit(labeled_df, feature_vector).apply(feature_vector)
    )
    reports = {}
    for segmentation, label_col in label_cols.items():
        cluster_stats = ClusterStats.of(points, label_col)
        reports[segmentation] = points.groupBy(col(label_col).alias("segment")).agg(
            count("*").alias("n_prescribers"),
            *(avg(name).alias(f"avg_{name}") for name in feature_cols),
            avg(cluster_stats.distance()).alias("spread"),
            avg(cluster_stats.silhouette()).alias("silhouette"),
        )
    return union_with_label("segmentation", reports)


def cluster_note_topics(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    k: int = 14,
    seed: int = 7,
) -> DataFrame:
    """Cluster notes into topics by their embeddings, to surface themes that keywords miss.

    Writes each topic's size and centroid to ``analytics.note_topics``.
    """
    vectors = spread(
        note_vectors(SourceReader(spark, source_dir)["note_vectors"]), "id"
    )
    points = materialize(
        vectors.select("id", l2_normalize(col("vector")).alias("point"))
    )
    assignments = materialize(
        with_nearest_center(points, fit_centers(points, "id", k, seed), "topic")
    )
    cluster_stats = ClusterStats.of(assignments, "topic")
    topics = assignments.groupBy("topic").agg(
        count("*").alias("n_notes"), cluster_stats.center().alias("center")
    )
    Lake(spark, output_dir)["analytics.note_topics"].replace(topics)
    distance = cluster_stats.distance().alias("distance")
    return assignments.select(col("id").alias("note_id"), "topic", distance)


def _segment_features(products: Sequence[str]) -> Column:
    """Build the feature vector, log-scaling counts so high-volume prescribers do not dominate."""
    activity = array("recency_days", ln("n_prescriptions"), ln("volume"))
    return concat(activity, product_shares(products))
