"""Tests for exact nearest-neighbour search over binary codes by Hamming distance."""

from unittest import mock

import numpy as np
import pytest

from fieldlens.llm.hamming_search import nearest_codes, sign_code
from fieldlens.llm.jobs import nearest_embeddings
from fieldlens.llm.multi_index import MultiIndex


def reference_search(items, queries, k):
    for query_id, query in queries.items():
        distances = sorted(
            (
                (
                    int.from_bytes(query, "big") ^ int.from_bytes(code, "big")
                ).bit_count(),
                item_id,
            )
            for item_id, code in items.items()
            if len(code) == len(query)
        )
        for rank, (distance, item_id) in enumerate(distances[:k], 1):
            yield query_id, rank, item_id, distance


@pytest.mark.parametrize(
    ("n_bytes", "n_codes"), [(1, 500), (3, 500), (8, 500), (16, 60), (8, 2)]
)
def test_index_matches_brute_force(n_bytes, n_codes):
    codes = np.random.default_rng(n_bytes).integers(
        0, 256, (n_codes, n_bytes), np.uint8
    )
    queries = np.concatenate([codes[:20] ^ np.uint8(1), ~codes[:5]])
    distances, indices = MultiIndex(codes).search(queries, 7)
    distance_matrix = np.bitwise_count(queries[:, None] ^ codes).sum(axis=2)
    assert np.array_equal(
        indices, np.argsort(distance_matrix, axis=1, kind="stable")[:, :7]
    )
    assert np.array_equal(distances, np.sort(distance_matrix, axis=1)[:, :7])


def test_search_radius_stops_growing_at_kth_distance():
    codes = np.random.default_rng(0).integers(0, 256, (1_000, 8), np.uint8)
    index = MultiIndex(codes)
    five_bit_mask = np.array([3, 0, 1, 0, 1, 0, 1, 0], np.uint8)
    with mock.patch.object(index, "_probe", wraps=index._probe) as probe:
        assert index.search(codes[:1] ^ five_bit_mask, 1)[0].tolist() == [[5]]
    assert [call.args[2] for call in probe.call_args_list] == [0, 0, 0, 0, 1, 1]


def test_sharded_search_handles_duplicates_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    items = {n: rng.bytes(4) if n % 3 else b"same" for n in range(300)} | {
        -1: b"x",
        900: b"y",
    }
    queries = {n: items[n] for n in (-1, 0, 1, 2, 150, 297)} | {901: b"no such length"}
    ignored_rows = [
        (None, b"same"),
        (1000, None),
        (1001, b""),
        (1, items[1]),
        (2, b"\xff" * 4),
    ]

    def make_codes_df(codes):
        rows = [(*row, "clash", "clash") for row in [*codes.items(), *ignored_rows]]
        schema = "n long, code binary, id string, rank string"
        return spark.createDataFrame(rows, schema).coalesce(2)

    hits_df = nearest_codes(
        make_codes_df(items),
        make_codes_df(queries),
        5,
        "n",
        shard_size=30,
        block_size=2,
    )
    assert sorted(map(tuple, hits_df.collect())) == sorted(
        reference_search(items, queries, 5)
    )
    assert (
        nearest_codes(
            make_codes_df(items).limit(0), make_codes_df(queries), 5, "n"
        ).collect()
        == []
    )


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [None, [], [1.0, -1.0, 0.0, None, float("nan"), 2.0, 0.0, 0.0, 0.5]]
    rows = (
        spark.createDataFrame(zip(vectors), "v array<float>")
        .select(sign_code("v"))
        .collect()
    )
    assert [row[0] for row in rows] == [None, None, b"\x84\x80"]


def test_nearest_embeddings_job_has_full_recall(spark, medium_dir):
    rows = spark.read.parquet(f"{medium_dir}/embeddings.parquet").collect()
    items = {
        row.vec_id: np.packbits(np.array(row.embedding) > 0).tobytes() for row in rows
    }
    expected = reference_search(
        items, {n: code for n, code in items.items() if n % 20 == 0}, 10
    )
    assert sorted(
        map(tuple, nearest_embeddings(spark, medium_dir).collect())
    ) == sorted(expected)
