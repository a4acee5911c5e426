"""Data profiling jobs for the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators import profiling
from fieldlens.operators.joins import union_with_label
from fieldlens.plans.commercial import Commercial
from fieldlens.session import run_concurrently
from fieldlens.sources.schemas import CORE_TABLES
from fieldlens.sources.tables import SourceReader

LABEL_AND_KEY_COLUMNS = {
    "hcp_master": ("specialty", "country", "hcp_tier", "territory_id"),
    "hcp_targeting": ("priority", "hcp_tier"),
    "prescriptions": ("product", "hcp_id"),
    "field_notes": ("doc_type", "region", "hcp_id"),
}


def table_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows of each source table, largest first, without loading the data."""
    sources = SourceReader(spark, source_dir)
    return profiling.count_rows(
        {table.upper(): sources[table] for table in CORE_TABLES}
    )


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute row, null and distinct counts and min/max values for every source column."""
    sources = SourceReader(spark, source_dir)
    tasks = [partial(profiling.exact_profile, sources[table]) for table in CORE_TABLES]
    return union_with_label(
        "table_name", dict(zip(CORE_TABLES, run_concurrently(spark, *tasks)))
    )


def profile_columns_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate every source column's distinct count, for tables too large to profile exactly."""
    sources = SourceReader(spark, source_dir)
    profiles = {
        table: profiling.approximate_profile(sources[table]) for table in CORE_TABLES
    }
    return union_with_label("table_name", profiles)


def check_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and blank values in every string column of the source tables."""
    sources = SourceReader(spark, source_dir)
    reports = {
        table: profiling.profile_completeness(sources[table]) for table in CORE_TABLES
    }
    return union_with_label("table_name", reports)


def value_frequencies(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """List the most frequent values of label and key columns, to detect drift and hot keys."""
    sources = SourceReader(spark, source_dir)
    reports = {
        table: profiling.top_k_values(sources[table], columns, k)
        for table, columns in LABEL_AND_KEY_COLUMNS.items()
    }
    return union_with_label("table_name", reports)


def measure_quantiles_approx(
    spark: SparkSession,
    source_dir: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of quantity and copay per product.

    Invalid prescriptions are included, since the purpose is to expose outliers.
    """
    data = Commercial(spark, source_dir)
    prescriptions = data.with_canonical_product(data["prescriptions"])
    measures = ["quantity", "copay_amount"]
    return profiling.approximate_quantiles(
        prescriptions, ["product"], measures, percentiles
    )
