"""Recency, frequency, volume and product mix per prescriber. Names and emails are never read."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    datediff,
    flatten,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from fieldlens.functions.arrays import nested_literal
from fieldlens.functions.dates import month_start
from fieldlens.functions.measures import or_zero
from fieldlens.plans.commercial import AS_OF, Commercial, copay
from fieldlens.sources.lake import Lake


def prescriber_features(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the feature table with one row per prescriber, including those with no prescriptions.

    Writes ``analytics.prescriber_features``, which also has a ``shares`` map keyed by product.
    """
    data = Commercial(spark, source_dir)
    products = get_canonical_products(data)
    shares = map_from_arrays(
        nested_literal(products, "array<string>"), product_shares(products)
    )
    features = (
        data.prescriber_ids.join(
            build_prescribing_features(data, as_of), "hcp_id", "left"
        )
        .fillna(0, ["n_prescriptions", "volume", "active_months", "n_products"])
        .withColumn("shares", shares)
        .drop("volumes")
    )
    return (
        Lake(spark, output_dir)["analytics.prescriber_features"]
        .replace(features)
        .drop("shares")
    )


def build_prescribing_features(data: Commercial, as_of: date) -> DataFrame:
    """Compute features and per-product ``volumes`` for each ``hcp_id`` with prescriptions."""
    has_product = col("product").isNotNull()
    # Pre-aggregating by month leaves few rows per prescriber, and later steps share one shuffle.
    monthly = (
        data.with_canonical_product(
            data.dispensed.filter(col("prescription_date") <= as_of)
        )
        .groupBy("hcp_id", "product", month_start("prescription_date").alias("month"))
        .agg(
            count("*").alias("n"),
            F.sum("quantity").alias("units"),
            F.sum(copay()).alias("copay"),
            count("copay_amount").alias("n_copays"),
            F.max("prescription_date").alias("latest"),
        )
        .repartition("hcp_id")
    )
    per_product = monthly.groupBy("hcp_id", "product").agg(
        *(F.sum(name).alias(name) for name in ("n", "units", "copay", "n_copays")),
        F.max("latest").alias("latest"),
        collect_list("month").alias("months"),
    )
    top_product = F.min(
        when(has_product, struct((-col("units")).alias("minus_units"), "product"))
    )
    return per_product.groupBy("hcp_id").agg(
        F.sum("n").alias("n_prescriptions"),
        F.sum("units").alias("volume"),
        size(array_distinct(flatten(collect_list("months")))).alias("active_months"),
        count("product").cast("int").alias("n_products"),
        datediff(lit(as_of), F.max("latest")).alias("recency_days"),
        try_divide(F.sum("copay").cast("double"), F.sum("n_copays")).alias("avg_copay"),
        top_product["product"].alias("top_product"),
        (-top_product["minus_units"] / F.sum("units")).alias("top_share"),
        map_from_entries(
            collect_list(when(has_product, struct("product", "units")))
        ).alias("volumes"),
    )


def product_shares(products: Sequence[str]) -> Column:
    """Return an array with each product's share of the prescriber's volume."""
    return transform(
        nested_literal(products, "array<string>"),
        lambda product: or_zero(
            try_divide(try_element_at("volumes", product), "volume")
        ),
    )


def get_canonical_products(data: Commercial) -> list[str]:
    """Return the sorted canonical product names from the alias table."""
    return sorted(
        product for (product,) in data.labels.canonical_values("product").collect()
    )
