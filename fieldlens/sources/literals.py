"""Small literal DataFrames with known size statistics, unlike those from ``createDataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def single_row_df(spark: SparkSession, *columns: Column) -> DataFrame:
    """Return a single-row DataFrame of the given column expressions."""
    return spark.range(0, 1, 1, numPartitions=1).select(*columns)


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the column names and types of ``schema``."""
    return spark.range(0).select(
        [lit(None).cast(c.dataType).alias(c.name) for c in schema]
    )
