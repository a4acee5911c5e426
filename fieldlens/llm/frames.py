"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, struct

from fieldlens.operators.joins import lookup_join
from fieldlens.sources.scratch import materialize


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def in_fold(row_id: Column | str, fold: int, folds: int) -> Column:
    """Check if the CRC-32 of the id string modulo ``folds`` is ``fold``; false for a null id."""
    id_col = col(row_id) if isinstance(row_id, str) else row_id
    return (crc32(id_col.cast("string").cast("binary")) % folds).eqNullSafe(fold)


def stratified_sample(
    df: DataFrame, stratum: str, per_stratum: int, limit: int
) -> DataFrame:
    """Sample about ``per_stratum`` rows from each stratum, up to ``limit`` rows in total.

    Smaller strata are included in full. Rows with the lowest ``draw``, a 64-bit hash, are selected.
    Each row's rank is estimated from its hash and the stratum size, which avoids sorting a stratum
    or shuffling it into a single partition.
    """
    counts_df = materialize(df.groupBy(stratum).count())
    approx_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
    sample_df = lookup_join(df, counts_df, stratum, "inner", "draw").filter(
        approx_rank <= per_stratum
    )
    return materialize(
        sample_df.orderBy(approx_rank, stratum).limit(limit).select(df.columns)
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, computing the struct once per row."""
    temp_name = f"_{uuid.uuid4().hex}"
    df = df.withColumn(temp_name, struct_col)
    fields = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in fields}).drop(
        temp_name
    )


def pack_rows(input_df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct so that ``columns`` can be added without name clashes."""
    aliased_cols = [column.alias(name) for name, column in columns.items()]
    return input_df.select(struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the input columns nested by :func:`pack_rows`, followed by ``extra_cols``."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in fields), *extra_cols)
