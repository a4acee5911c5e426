"""Tests for spot signature extraction, Jaccard similarity and near-duplicate clustering."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import floor

from fieldlens.llm.spot_signatures import (
    ANCHORS,
    SpotSignatureExtractor,
    add_signatures,
    signatures_to_hex,
    group_similar_documents,
    length_bucket,
    jaccard_similarity,
)
from tests.llm.support import (
    assert_rows_preserved,
    index_by_doc_id,
    make_docs_df,
    reference_connected_components,
    make_edge_case_df,
    generate_text,
)


def plain_signatures(text, chain_length=2, spacing=1):
    words = text.lower().split()

    def build_chain(position):
        content_words = [word for word in words[position:] if word not in ANCHORS]
        return content_words[spacing - 1 :: spacing][:chain_length]

    return {
        (word, *build_chain(position))
        for position, word in enumerate(words)
        if word in ANCHORS
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words[: len(words) - rng.randint(0, 2 * n_edits)])


@pytest.mark.parametrize("shape", [(2, 1), (1, 1), (3, 2)])
def test_jaccard_similarity_matches_reference(spark, shape):
    pairs = [
        (generate_text(n, 120), apply_random_edits(generate_text(n, 120), n, 2 * n))
        for n in range(15)
    ]
    extractor = SpotSignatureExtractor(ANCHORS, *shape)
    signatures_df = (
        spark.createDataFrame(pairs)
        .select(*map(extractor.signatures, ["_1", "_2"]))
        .toDF(*"ab")
    )
    rows = signatures_df.select(
        jaccard_similarity(signatures_df[0], signatures_df[1]),
        jaccard_similarity(signatures_df[0], signatures_df[1], 0.6),
    ).collect()
    expected = [
        jaccard(*(plain_signatures(text, *shape) for text in pair)) for pair in pairs
    ]
    assert list(map(tuple, rows)) == [
        (value, value * (value >= 0.6)) for value in expected
    ]


def test_signatures_ignore_boilerplate_case_and_punctuation(spark):
    article = generate_text(1, 80) + " closing words"
    texts = [
        article,
        f"Home | Sports | Weather\n{article.upper().replace(' ', ',  ')}\nContact | Jobs",
    ]
    assert (
        add_signatures(make_docs_df(spark, texts))
        .select(signatures_to_hex("signatures"))
        .distinct()
        .count()
        == 1
    )


def test_lengths_within_threshold_fall_in_same_or_adjacent_buckets(spark):
    lengths_df = spark.range(1, 20_000)
    bucket_diff = length_bucket(floor(lengths_df.id * 1.25), 0.8) - length_bucket(
        lengths_df.id, 0.8
    )
    assert tuple(lengths_df.agg(F.min(bucket_diff), F.max(bucket_diff)).first()) == (
        0,
        1,
    )


def test_edge_case_texts_get_distinct_signatures_without_python_udfs(spark):
    docs = make_edge_case_df(spark)
    rows = add_signatures(docs).collect()
    assert_rows_preserved(rows, docs)
    signatures = {
        doc_id: tuple(row.signatures) for doc_id, row in index_by_doc_id(rows).items()
    }
    assert signatures[0] == signatures[1] and all(signatures.values())
    assert len(set(signatures.values())) == len(signatures) - 1
    plan = add_signatures(
        spark.range(3).selectExpr("string(id) AS text")
    )._jdf.queryExecution()
    assert "Python" not in plan.toString()


def test_clusters_match_brute_force(spark):
    shared_suffix = generate_text(99, 60)
    texts = [
        apply_random_edits(f"{generate_text(n % 6, 90)} {shared_suffix}", n, n % 11)
        for n in range(90)
    ]
    texts += [
        " ".join(generate_text(50, 400).split()[start : start + 200])
        for start in range(0, 150, 15)
    ]
    signatures = dict(enumerate(map(plain_signatures, texts)))
    edges = [
        (a, b)
        for a, b in combinations(signatures, 2)
        if jaccard(signatures[a], signatures[b]) >= 0.8
    ]
    expected = reference_connected_components(signatures, edges)
    assert 6 < len(set(expected.values())) < 80
    assert (
        dict(group_similar_documents(make_docs_df(spark, texts)).collect()) == expected
    )


def test_clustering_handles_edge_case_rows(spark):
    docs = make_edge_case_df(spark)
    rows = group_similar_documents(docs).collect()
    assert len(rows) == docs.count()
    assert dict(rows) == {None: None, 0: 0, 1: 0, **{n: n for n in range(2, 10)}}
    assert group_similar_documents(docs.limit(0)).collect() == []
