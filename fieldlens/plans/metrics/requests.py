"""Jobs that query the semantic model by metric name, plus one that validates the model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, get, lit, when

from fieldlens.functions.measures import total, sum_if
from fieldlens.operators.integrity import ROW_COUNT
from fieldlens.operators.joins import union_with_label
from fieldlens.operators.semantic import Between, SemanticModel, Request
from fieldlens.plans.commercial import AS_OF, Commercial
from fieldlens.plans.metrics.model import (
    PRESCRIPTIONS,
    build_commercial_model,
    build_model_tables,
    read_model_tables,
)
from fieldlens.sources.lake import Lake

PRESCRIBING_OVERVIEW = Request(
    measures=(
        "n_prescriptions",
        "volume",
        "avg_quantity",
        "copay_total",
        "n_prescribers",
    ),
    dimensions=("product", "tier", "specialty", "country"),
    filters={"date": Between(high=AS_OF)},
)

CROSSTAB_GRAINS = {
    "product_quarter": ("product", "quarter"),
    "product": ("product",),
    "quarter": ("quarter",),
    "total": (),
}
TIER_COLUMNS = {"tier_1": "Tier 1", "tier_2": "Tier 2", "tier_3": "Tier 3"}


def metric_query(
    spark: SparkSession,
    source_dir: str,
    request: Request = PRESCRIBING_OVERVIEW,
    star_dir: str | None = None,
) -> DataFrame:
    """Aggregate the requested measures by the requested dimensions using the semantic model.

    Defaults to prescribing to date by product, tier, specialty and country. If ``star_dir`` is set,
    reads the curated star schema from that directory instead of cleaning the sources again.
    """
    if star_dir:
        return build_commercial_model().query(
            read_model_tables(Lake(spark, star_dir)), request
        )
    return build_commercial_model().query(
        build_model_tables(Commercial(spark, source_dir)), request
    )


def metric_query_mixed_grain(
    spark: SparkSession, source_dir: str, dimensions: Sequence[str] = ("region",)
) -> DataFrame:
    """Query territory, prescriber and prescription measures, each aggregated at its own grain.

    A dimension that is not reachable from every measure (e.g. reps by product) is rejected.
    """
    territory_measures = ["active_reps", "addressable_patients", "penetration"]
    request = Request(
        [*territory_measures, "n_profiles", "avg_engagement", "volume"], dimensions
    )
    return metric_query(spark, source_dir, request).withColumnRenamed(
        "n_profiles", "n_prescribers"
    )


def metric_rollup(
    spark: SparkSession,
    source_dir: str,
    hierarchy: Sequence[str] = ("region", "territory_id", "product"),
    measures: Sequence[str] = ("n_prescriptions", "volume", "n_prescribers"),
) -> DataFrame:
    """Roll up measures along a hierarchy; ``depth`` is the number of levels grouped on."""
    grouping_sets = [hierarchy[:depth] for depth in range(len(hierarchy) + 1)]
    request = Request(measures, hierarchy, subtotals=grouping_sets)
    return metric_query(spark, source_dir, request).withColumnRenamed("level", "depth")


def metric_crosstab(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cross-tabulate volume by product and quarter, with tiers as columns and all subtotals."""
    tier_grouping_sets = [
        (*dimensions, "tier") for dimensions in CROSSTAB_GRAINS.values()
    ]
    # The empty grouping set adds no volume; it guarantees a total row even for empty input.
    request = Request(
        ["volume"], ["product", "quarter", "tier"], subtotals=[*tier_grouping_sets, ()]
    )
    grain = get(lit([*CROSSTAB_GRAINS, "total"]), "level").alias("grain")
    volume = when(col("level") < len(tier_grouping_sets), col("volume"))
    tier = col("tier")
    is_other = tier.isNull() | ~tier.isin(*TIER_COLUMNS.values())
    return (
        metric_query(spark, source_dir, request)
        .withColumn("volume", volume)
        .groupBy(grain, "product", "quarter")
        .agg(
            *(
                sum_if(tier == label, "volume").alias(name)
                for name, label in TIER_COLUMNS.items()
            ),
            sum_if(is_other, "volume").alias("tier_other"),
            total("volume").alias("volume"),
        )
    )


def validate_semantic_model(
    spark: SparkSession, source_dir: str, model: SemanticModel | None = None
) -> DataFrame:
    """Validate the model's many-to-one relationships against raw and curated data."""
    data = Commercial(spark, source_dir)
    model = model or build_commercial_model()
    curated = build_model_tables(data)
    model.check_definitions(curated)
    counts = data.dispensed.groupBy("hcp_id").agg(count("*").alias(ROW_COUNT))
    reports = {
        "raw": model.check_links({table: data[table] for table in curated}),
        "curated": model.check_links(
            {**curated, PRESCRIPTIONS: data.of_known_prescribers(counts)}
        ),
    }
    return union_with_label("stage", reports)
