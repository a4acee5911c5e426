"""Tests for SimHash fingerprints, BK-tree search and near-duplicate clustering."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, xxhash64
from xxhash import xxh64_intdigest

from fieldlens.llm.bk_trees import BkForest, build_trees
from fieldlens.llm.jobs import simhash_groups
from fieldlens.llm.simhash import (
    add_fingerprints,
    drop_near_duplicates,
    group_fingerprints,
)
from fieldlens.sources.scratch import materialize
from tests.llm.support import (
    assert_rows_preserved,
    make_docs_df,
    reference_connected_components,
    make_edge_case_df,
    generate_text,
)
from tests.support import logged_stages, session_settings

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_clusters(fingerprints, radius):
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b) for (a, x), (b, y) in pairs if ((x ^ y) & ALL_BITS).bit_count() <= radius
    ]
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints(seed, count):
    """Generate fingerprints, most of them within a small Hamming distance of another."""
    rng = random.Random(seed)
    fingerprints = [0, ALL_BITS]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        fingerprints.append(
            rng.getrandbits(64)
            if rng.random() < 0.05
            else rng.choice(fingerprints) ^ flip_mask
        )
    rng.shuffle(fingerprints)
    return np.array(fingerprints, np.uint64).view(np.int64)


def test_edge_case_fingerprints_match_reference(spark):
    docs = make_edge_case_df(spark)
    rows = add_fingerprints(docs).collect()
    assert_rows_preserved(rows, docs)
    assert all(
        row.fingerprint & ALL_BITS == reference_fingerprint(row.text) for row in rows
    )


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = add_fingerprints(make_docs_df(spark, ["Two\t Wörds "]))
    assert docs.filter(col("fingerprint") == xxhash64(lit("two wörds"))).count() == 1


@pytest.mark.parametrize("radius", [0, 3, 64])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    nodes = generate_clustered_fingerprints(radius, 300)
    offsets = np.array([0, 1, 120, 300])
    tree_ids = np.arange(300) % 3
    forest = BkForest(nodes, build_trees(nodes, offsets), offsets)
    matches = [
        pair for batch in forest.search(nodes, tree_ids, radius) for pair in zip(*batch)
    ]
    assert sorted(matches) == [
        (probe, node)
        for probe, tree_id in enumerate(tree_ids)
        for node in range(offsets[tree_id], offsets[tree_id + 1])
        if (int(nodes[probe] ^ nodes[node]) & ALL_BITS).bit_count() <= radius
    ]


def test_clusters_match_brute_force_with_sharded_buckets_and_shuffle_joins(
    spark, without_broadcasts
):
    fingerprints = dict(
        enumerate(generate_clustered_fingerprints(1, 400).tolist() + [7] * 200)
    )
    fingerprints_df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    clusters_df = group_fingerprints(fingerprints_df.coalesce(2), shard_size=4)
    assert dict(
        clusters_df.select("doc_id", "component_id").collect()
    ) == reference_clusters(fingerprints, 3)


def test_simhash_job_matches_brute_force(spark, small_dir):
    rows = (
        spark.read.parquet(f"{small_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    clusters = reference_clusters(fingerprints, 3)
    assert len(set(clusters.values())) < len(clusters)
    expected = [(n, f"{fingerprints[n]:016x}", clusters[n]) for n in sorted(clusters)]
    assert sorted(map(tuple, simhash_groups(spark, small_dir).collect())) == expected


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = make_edge_case_df(spark)
    original = generate_text(0, 3_000)
    duplicates = [
        (20, original),
        (21, original.upper()),
        (22, original + " more"),
        (20, original),
    ]
    duplicates_df = spark.createDataFrame(duplicates, "doc_id long, text string")
    deduplicated_df = drop_near_duplicates(
        docs.unionByName(duplicates_df, allowMissingColumns=True)
    )
    assert deduplicated_df.columns == docs.columns
    doc_ids = [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()]
    assert doc_ids == [None, 0, 3, 4, 5, 6, 7, 8, 9, 20]
    assert drop_near_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_keeps_one_row_per_cluster_with_duplicate_or_null_ids(
    spark, broadcast_limit
):
    expected = [(1, "a"), (5, "z"), (6, "b"), (6, "c"), (7, "d"), (None, "E"), (8, "F")]
    duplicates = [(5, "a"), (None, "d"), (None, "e"), (9, "b"), *[(8, "f")] * 100]
    docs = spark.createDataFrame(
        duplicates + expected, "doc_id long, text string"
    ).coalesce(2)
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        rows = drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(expected, key=repr)


def test_unique_texts_are_not_shuffled(spark):
    texts = [random.Random(n % 900).randbytes(4_000).hex() for n in range(1_000)]
    docs = materialize(make_docs_df(spark, texts))
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "600"}
    with session_settings(spark, broadcast_conf), logged_stages(spark) as stages:
        rows = drop_near_duplicates(docs).collect()
    assert sorted(map(tuple, rows)) == list(enumerate(texts[:900]))
    max_shuffle_bytes = max(
        stage.get("internal.metrics.shuffle.write.bytesWritten", 0) for stage in stages
    )
    assert max_shuffle_bytes < sum(map(len, texts)) / 4
