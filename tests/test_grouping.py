"""Test that grouping by high-cardinality keys stays exact and keeps rows per task bounded."""

from pyspark.sql.functions import col, when

from fieldlens.operators.profiling import exact_profile
from tests.support import rows_per_task, collect_sorted_tuples


def test_exact_profile_counts_distinct_values_with_bounded_task_size(
    spark, without_broadcasts
):
    label = when(col("id") % 4 > 0, when(col("id") < 4, "rare").otherwise("common"))
    df = spark.range(0, 40_000, 1, 2).withColumn("label", label)
    with rows_per_task(spark, 4_000) as task_row_counts:
        assert collect_sorted_tuples(exact_profile(df)) == [
            ("id", 40_000, 0, 40_000, "0", "39999"),
            ("label", 40_000, 10_000, 2, "common", "rare"),
        ]
    assert max(task_row_counts) < 5_000
    assert collect_sorted_tuples(exact_profile(df.select("id").limit(0))) == [
        ("id", 0, 0, 0, None, None)
    ]
