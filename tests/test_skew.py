"""Skew-handling operators match their naive equivalents and spread hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    greatest,
    lit,
    pmod,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from fieldlens.operators.components import group_by_shared_values
from fieldlens.operators.exposure import count_documents_per_owner
from fieldlens.operators.integrity import find_duplicate_keys
from fieldlens.operators.joins import detect_hot_keys, lookup_join, prefilter_by_keys
from fieldlens.operators.overlap import find_best_overlap
from fieldlens.operators.ranking import add_row_numbers
from fieldlens.sources.scratch import materialize
from tests.support import (
    rows_per_task,
    session_settings,
    shuffled_rows,
    collect_sorted_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture(scope="module")
def facts(spark):
    """Skewed fact table: a third of the rows have key 0 and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 1000)
    return materialize(spark.range(0, 12_000, 1, 16).withColumn("key", key))


@pytest.fixture(scope="module")
def dimension(spark):
    return materialize(
        spark.range(900).select(col("id").alias("key"), (-col("id")).alias("x"))
    )


@pytest.mark.parametrize("row_id", ["id", None])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(
    facts, dimension, without_broadcasts, how, row_id
):
    salted_df = lookup_join(facts, dimension, "key", how, row_id)
    assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
        facts.join(dimension, "key", how)
    )


@pytest.mark.parametrize("row_id", ["id", None])
def test_salted_lookup_spreads_hot_and_null_keys(
    spark, facts, dimension, without_broadcasts, row_id
):
    def max_partition_size(df):
        return max(
            Counter(
                collect_sorted_tuples(df.select(spark_partition_id(), "x").drop("x"))
            ).values()
        )

    with session_settings(
        spark, NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"}
    ):
        assert max_partition_size(facts.join(dimension, "key", "left")) >= 4_000
        assert (
            max_partition_size(lookup_join(facts, dimension, "key", row_id=row_id))
            < 2_000
        )


def test_only_hot_keys_are_salted(facts):
    assert len(detect_hot_keys(facts, ["key"])) == 2
    assert detect_hot_keys(facts, ["id"]) == {}


def test_lookup_join_rejects_join_types_unsafe_for_salting(facts, dimension):
    with pytest.raises(ValueError):
        lookup_join(facts, dimension, "key", "full")


@pytest.mark.parametrize("keys", [["key"], []])
def test_range_partitioned_row_numbers_match_window_function(spark, facts, keys):
    window_row_number = row_number().over(Window.partitionBy(*keys).orderBy(desc("id")))
    with session_settings(spark, NO_COALESCE_CONF):
        numbered_df = add_row_numbers(facts, keys, [desc("id")], "n")
        assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
            facts.withColumn("n", window_row_number)
        )


@pytest.mark.parametrize("sizes", [(3, 0), (10_000, 30), (10_000, 10_000)])
def test_best_overlap_matches_brute_force(spark, sizes):
    rng = random.Random(3)

    def make_rows(count):
        return [
            (
                row_id,
                rng.choice("aaaabcdefg"),
                sorted(
                    rng.sample("klmnopqrstuvwxyz", rng.choice([0, 1, 2, 3, 4, 6, 14]))
                ),
                rng.randint(0, 5),
            )
            for row_id in range(count)
        ]

    probes = make_rows(150) + [(150, "lonely", ["k"], 5)]
    candidates = make_rows(200)
    expected = []
    for probe_id, group, terms, day in probes:
        eligible = [c for c in candidates if c[1] == group and c[3] <= day]
        scores = [(len(set(terms) & set(c[2])), c[3], c[0]) for c in eligible]
        if scores:
            expected.append((probe_id, max(scores)[0], max(scores)[2]))

    schema = "id int, group string, terms array<string>, day int"
    candidates_df = spark.createDataFrame(candidates, schema).withColumn(
        "candidate", struct("id")
    )
    result_df = find_best_overlap(
        spark.createDataFrame(probes, schema), candidates_df, "id", *sizes
    )
    assert (
        sorted(collect_sorted_tuples(result_df, "id", "overlap", "candidate.id"))
        == expected
    )


def test_best_overlap_shuffle_scales_linearly_with_hot_group_size(spark):
    def count_shuffled_rows(count):
        words = (pmod(F.hash("id", lit(n)), lit(200)).cast("string") for n in range(4))
        terms = sort_array(array_distinct(array(*words)))
        df = spark.range(0, count, 1, 2).selectExpr("id", "'hot' AS group", "0 AS day")
        df = materialize(df.withColumns({"terms": terms, "candidate": struct("id")}))
        with shuffled_rows(spark) as shuffle_counts:
            assert (
                find_best_overlap(df, df, "id", shard_size=500, list_size=100).count()
                == count
            )
        return sum(shuffle_counts)

    assert count_shuffled_rows(20_000) < 11 * count_shuffled_rows(2_000)


@pytest.mark.parametrize(
    ("limit", "most"), [("10m", 1_000), ("5k", 2_500), ("-1", 20_000)]
)
def test_prefilter_keeps_all_matches_and_bounds_false_positives(spark, limit, most):
    keys_df = materialize(
        spark.range(0, 20_000, 20).withColumn("padding", xxhash64("id"))
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        filtered_rows = collect_sorted_tuples(
            prefilter_by_keys(spark.range(20_000), keys_df, "id")
        )
    assert (
        set(collect_sorted_tuples(keys_df, "id")) <= set(filtered_rows)
        and len(filtered_rows) <= most
    )


def test_hot_key_detection_is_cached_per_table_and_key(spark, facts):
    detect_hot_keys(facts, ["key"])
    with shuffled_rows(spark) as shuffle_counts:
        detect_hot_keys(facts, ["key"])
    assert not shuffle_counts


def test_long_chain_and_hub_each_form_one_connected_component(spark):
    chain = random.Random(5).sample(range(1000, 1200), 200)
    rows = [
        (node, f"link {i + step}") for i, node in enumerate(chain) for step in (0, 1)
    ]
    rows += [(node, "hub") for node in range(5, 305)] + [
        (1, None),
        (2, None),
        (3, "own"),
        (3, "own"),
    ]
    components_df = group_by_shared_values(
        materialize(spark.createDataFrame(rows, "node int, value string")),
        "node",
        "value",
    )
    expected = [(node, node, 1) for node in (1, 2, 3)] + [
        (node, 5, 300) for node in range(5, 305)
    ]
    assert sorted(collect_sorted_tuples(components_df)) == expected + [
        (node, 1000, 200) for node in range(1000, 1200)
    ]


def test_document_is_counted_once_per_owner(spark):
    rng = random.Random(8)
    documents = {doc_id: set(rng.choices("aaaabbcdefgz", k=3)) for doc_id in range(60)}
    owners = {owner: set(rng.choices("aaabbcdefgy", k=2)) for owner in range(30)}
    mentions = [
        (doc_id, doc_id, value)
        for doc_id, values in documents.items()
        for value in values
    ]
    counts_df = count_documents_per_owner(
        spark.createDataFrame(mentions, "document int, day int, value string"),
        spark.createDataFrame(
            [(owner, value) for owner, values in owners.items() for value in values]
            * 2,
            "owner int, value string",
        ),
    )
    docs_by_owner = {
        o: [d for d in documents if documents[d] & owners[o]] for o in owners
    }
    assert sorted(collect_sorted_tuples(counts_df)) == [
        (o, len(ds), max(ds)) for o, ds in docs_by_owner.items() if ds
    ]


def test_duplicate_key_detection_bounds_rows_per_task(spark, without_broadcasts):
    key = when(col("id") >= 40_000, -1).otherwise(greatest("id", lit(2)))
    df = spark.range(0, 60_000, 1, 2).select(
        key.alias("key"), (col("id") == 0).alias("x")
    )
    with rows_per_task(spark, 4_000) as task_row_counts:
        duplicates = collect_sorted_tuples(find_duplicate_keys(df, ["key"]))
    assert duplicates == [(-1, 20_000, 1, "exact"), (2, 3, 2, "conflicting")]
    assert max(task_row_counts) < 5_000
