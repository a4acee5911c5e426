"""Table profiling. The number of full passes over a table does not grow with its column count."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline_outer,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
    xxhash64,
)

from fieldlens.functions.measures import total, sum_if
from fieldlens.operators.grouping import aggregate_by_key_frequency
from fieldlens.operators.joins import union_by_name
from fieldlens.operators.ranking import top_k
from fieldlens.sources.literals import single_row_df

# 2^15 registers give a standard error of 0.6%.
SKETCH_BITS = 15


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``tbl`` and ``row_count`` for each table, largest first, including empty tables."""
    spark = next(iter(tables.values())).sparkSession
    table_names = single_row_df(spark, explode(lit(list(tables))).alias("tbl"))
    row_markers = [
        df.select(lit(name).alias("tbl"), lit(1).alias("row"))
        for name, df in tables.items()
    ]
    counts = (
        union_by_name([table_names, *row_markers])
        .groupBy("tbl")
        .agg(count("row").alias("row_count"))
    )
    return counts.orderBy(desc("row_count"), "tbl")


def get_string_columns(rows: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in rows.dtypes if dtype == "string"]


def aggregate_per_column(
    rows: DataFrame,
    columns: Sequence[str],
    stats_fn: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per ``column_name`` with the aggregates that ``stats_fn`` builds for it."""
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            *(value.alias(name) for name, value in stats_fn(column).items()),
        )
        for column in columns
    ]
    return rows.agg(array(*column_stats).alias("columns")).select(
        inline_outer("columns")
    )


def exact_profile(rows: DataFrame) -> DataFrame:
    """Return exact row, null and distinct counts and the min and max (as strings) per column.

    Values are unpivoted and counted first, using one value column per data type so that min and
    max are compared in the original type. A zero-weight row of nulls ensures that every column is
    reported even when the table is empty.
    """
    value_cols = {
        dtype: f"_value{i}"
        for i, dtype in enumerate(dict.fromkeys(dict(rows.dtypes).values()))
    }
    cells = [
        struct(
            lit(column).alias("column_name"),
            *(
                (col(column) if dtype == column_dtype else lit(None).cast(dtype)).alias(
                    value_col
                )
                for dtype, value_col in value_cols.items()
            ),
        )
        for column, column_dtype in rows.dtypes
    ]
    zero_weight_row = single_row_df(rows.sparkSession, lit(0).alias("_weight"))
    # Each projection reads one column, so together they cost at most one scan of a columnar table.
    projections = [
        rows.select(cell.alias("cell"), lit(1).alias("_weight")) for cell in cells
    ]
    nulls = [lit(None).cast(dtype).alias(column) for column, dtype in rows.dtypes]
    placeholders = zero_weight_row.select(*nulls, "_weight").select(
        explode(array(*cells)), "_weight"
    )
    keys = ["column_name", *value_cols.values()]
    frequencies = aggregate_by_key_frequency(
        union_by_name([*projections, placeholders.toDF("cell", "_weight")]).select(
            "cell.*", "_weight"
        ),
        keys,
        lambda df: df.groupBy(keys).agg(F.sum("_weight").alias("n")),
    )
    non_null_marker = coalesce(
        *(when(col(value_col).isNotNull(), True) for value_col in value_cols.values())
    )

    def aggregate_as_string(agg_fn: Callable[[str], Column]) -> Column:
        return coalesce(
            *(
                _format_as_string(agg_fn(value_col), dtype)
                for dtype, value_col in value_cols.items()
            )
        )

    return frequencies.groupBy("column_name").agg(
        total("n").alias("n_rows"),
        sum_if(non_null_marker.isNull(), "n").alias("n_null"),
        count(non_null_marker).alias("n_distinct"),
        aggregate_as_string(F.min).alias("min_value"),
        aggregate_as_string(F.max).alias("max_value"),
    )


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a mergeable HyperLogLog sketch."""
    return hll_sketch_agg(when(col(column).isNotNull(), xxhash64(column)), SKETCH_BITS)


def approximate_profile(rows: DataFrame) -> DataFrame:
    """Count rows and nulls and estimate distinct values per column, shuffling only sketches."""

    def build_stats(column: str) -> dict[str, Column]:
        estimate = hll_sketch_estimate(distinct_sketch(column))
        return {
            "n_rows": count("*"),
            "n_null": count("*") - count(column),
            "approx_distinct": least(estimate, count(column)),
        }

    return aggregate_per_column(rows, rows.columns, build_stats)


def profile_completeness(rows: DataFrame) -> DataFrame:
    """Return null and blank counts and the ``missing_rate`` for each string column."""

    def build_stats(column: str) -> dict[str, Column]:
        return {
            "n_rows": count("*"),
            "n_null": count("*") - count(column),
            "n_blank": count_if(trim(column) == ""),
        }

    rate = try_divide(col("n_null") + col("n_blank"), "n_rows")
    return aggregate_per_column(rows, get_string_columns(rows), build_stats).withColumn(
        "missing_rate", rate
    )


def count_range_violations(rows: DataFrame, bounds: Mapping[str, tuple]) -> DataFrame:
    """Count the values below and above each column's inclusive bounds. Nulls are ignored."""

    def build_stats(column: str) -> dict[str, Column]:
        low, high = bounds[column]
        return {
            "n_checked": count(column),
            "n_below": count_if(col(column) < low),
            "n_above": count_if(col(column) > high),
        }

    rate = try_divide(col("n_below") + col("n_above"), "n_checked")
    return aggregate_per_column(rows, list(bounds), build_stats).withColumn(
        "fail_rate", rate
    )


def compute_pattern_rates(
    rows: DataFrame, detectors: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Return the match count and ``match_rate`` for each string column and ``detector``."""

    def build_stats(column: str) -> dict[str, Column]:
        detector_stats = [
            struct(
                lit(name).alias("detector"),
                count(column).alias("n_values"),
                count_if(detector(col(column))).alias("n_matches"),
            )
            for name, detector in detectors.items()
        ]
        return {"hits": array(*detector_stats)}

    return (
        aggregate_per_column(rows, get_string_columns(rows), build_stats)
        .select("column_name", inline_outer("hits"))
        .withColumn("match_rate", try_divide("n_matches", "n_values"))
    )


def value_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``n_rows`` per ``column_name`` and ``raw_value`` of string columns, including nulls."""
    unpivoted = rows.unpivot([], list(columns), "column_name", "raw_value")
    return unpivoted.groupBy("column_name", "raw_value").agg(count("*").alias("n_rows"))


def top_k_values(rows: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Return the ``k`` most frequent values per column, with their ``share`` of all rows."""
    order_by = [desc("n_rows"), asc_nulls_last("raw_value")]
    share = col("n_rows") / rows.agg(count("*")).scalar()
    top_values = top_k(
        value_counts(rows, columns), ["column_name"], order_by, k, "value_rank"
    )
    return top_values.select(
        "column_name", "value_rank", "raw_value", "n_rows", share.alias("share")
    )


def approximate_quantiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 1_000,
) -> DataFrame:
    """Estimate percentiles per group and measure, with relative rank error up to 1/``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        struct(
            lit(measure).alias("measure"),
            count(measure).alias("n_values"),
            percentile_approx(col(measure).cast("double"), fractions, accuracy).alias(
                "values"
            ),
        )
        for measure in measures
    ]
    by_percentile = map_from_arrays(lit(list(percentiles)), "values")
    return (
        rows.groupBy(*group_cols)
        .agg(array(*summaries).alias("summaries"))
        .select(*group_cols, inline_outer("summaries"))
        .select("*", explode(by_percentile).alias("percentile", "approx_value"))
        .select(*group_cols, "measure", "percentile", "n_values", "approx_value")
    )


def cumulative_histogram(
    rows: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``count``, running total ``up_to`` and group total ``overall`` per group and value.

    Intended for low-cardinality values, such as a number of days.
    """
    group_window = Window.partitionBy(*group_cols)
    totals = {
        "up_to": F.sum("count").over(group_window.orderBy(value_col)),
        "overall": F.sum("count").over(group_window),
    }
    return rows.groupBy(*group_cols, value_col).count().withColumns(totals)


def histogram_percentile(value_col: str, percentile: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value covering ``percentile``% of rows."""
    return F.min(
        when(col("up_to") * 100 >= col("overall") * percentile, col(value_col))
    )


def _format_as_string(value: Column, dtype: str) -> Column:
    text = value.cast("string")
    return substring_index(text, ".", 1) if dtype.startswith("timestamp") else text
