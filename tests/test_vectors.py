"""Test vector search, nearest neighbors and embeddings against brute-force NumPy results."""

import numpy as np
import pytest
from pyspark.sql.functions import col, input_file_name, lit

from fieldlens.operators.embedding import TextEmbedding
from fieldlens.operators.neighbors import nearest_neighbors
from fieldlens.operators.vector_index import VectorIndex, exact_search
from fieldlens.plans import search
from fieldlens.plans.search.meaning import open_vector_index
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    query,
    rows_per_task,
    collect_sorted_tuples,
    load_normalized_embeddings,
    write_sources,
)


def random_vectors(spark, count, id_col="id", size=8, seed=0):
    points = np.random.default_rng(seed).normal(size=(count, size))
    df = spark.createDataFrame(
        list(enumerate(points.tolist())), f"{id_col} int, vector array<double>"
    )
    return materialize(df), dict(
        enumerate(points / np.linalg.norm(points, axis=1)[:, None])
    )


def check_and_rank_hits(hits_df, query_vectors, item_vectors, k, skip_self=False):
    """Validate cosine similarities and ordering. Return a (rank, cosine, exact top-k cosines)
    tuple for each hit, and the expected number of hits."""
    matrix = np.array(list(item_vectors.values()))
    hits_by_query = {}
    for query_id, rank, item_id, cosine in hits_df.collect():
        assert abs(cosine - query_vectors[query_id] @ item_vectors[item_id]) <= 1e-12
        assert not (skip_self and item_id == query_id)
        hits_by_query.setdefault(query_id, []).append(
            (rank, -round(cosine, 6), item_id, cosine)
        )
    results = []
    n_top = min(k + skip_self, len(item_vectors))
    for query_id, rows in hits_by_query.items():
        rows.sort()
        assert [row[0] for row in rows] == list(range(1, len(rows) + 1))
        assert rows == sorted(rows, key=lambda row: row[1:]) and len(
            {r[2] for r in rows}
        ) == len(rows)
        top_cosines = np.partition(matrix @ query_vectors[query_id], -n_top)[-n_top:]
        ground_truth = np.sort(top_cosines)[::-1][skip_self:]
        results += [(rank, cosine, ground_truth) for rank, _, _, cosine in rows]
    return results, len(query_vectors) * min(k, len(item_vectors) - skip_self)


@pytest.mark.parametrize("source", ["small_dir", "large_dir", "awkward_dir"])
def test_approximate_search_recall_is_at_least_90_percent(spark, request, source):
    source_dir = request.getfixturevalue(source)
    query_vectors = load_normalized_embeddings(source_dir, "saved_searches")
    note_vectors = load_normalized_embeddings(source_dir, "note_vectors")
    hits, n_expected = check_and_rank_hits(
        search.vector_search_approx(spark, source_dir), query_vectors, note_vectors, 10
    )
    assert (
        sum(cosine >= ground_truth[-1] - 1e-6 for _, cosine, ground_truth in hits)
        >= 0.9 * n_expected
    )


def test_vector_index_prunes_clusters_and_is_reused(spark, medium_dir, output_dir):
    first_hits = collect_sorted_tuples(
        search.vector_search_approx(spark, medium_dir, output_dir)
    )
    index = open_vector_index(Lake(spark, output_dir))
    assert index.n_probes < len(index.centroids) / 2
    assert_same_rows(
        collect_sorted_tuples(
            search.vector_search_approx(spark, medium_dir, output_dir)
        ),
        first_hits,
    )
    assert (
        open_vector_index(Lake(spark, output_dir)).members.inputFiles()
        == index.members.inputFiles()
    )


def test_vector_index_is_rebuilt_when_vectors_change(
    spark, small_dir, awkward_dir, output_dir
):
    search.vector_search_approx(spark, small_dir, output_dir)
    hits = collect_sorted_tuples(
        search.vector_search_approx(spark, awkward_dir, output_dir), "note_id"
    )
    assert (
        hits
        and {note_id for (note_id,) in hits}
        <= load_normalized_embeddings(awkward_dir, "note_vectors").keys()
    )


def test_tiled_search_matches_untiled_search(spark):
    vectors_df, _ = random_vectors(spark, 400)
    queries_df, _ = random_vectors(spark, 90, "query_id", seed=1)
    index = VectorIndex.build(vectors_df, 4)
    assert_same_rows(
        exact_search(vectors_df, queries_df, 4, tile=25).collect(),
        exact_search(vectors_df, queries_df, 4).collect(),
    )
    assert_same_rows(
        index.search(queries_df, 4, tile=7).collect(),
        index.search(queries_df, 4).collect(),
    )


@pytest.mark.parametrize("source", ["large_dir", "awkward_dir"])
def test_similar_notes_are_within_tolerance_of_exact_neighbors(spark, request, source):
    source_dir = request.getfixturevalue(source)
    note_vectors = load_normalized_embeddings(source_dir, "note_vectors")
    hits, n_expected = check_and_rank_hits(
        search.similar_notes_approx(spark, source_dir),
        note_vectors,
        note_vectors,
        5,
        skip_self=True,
    )
    assert len(hits) == n_expected
    assert (
        sum(
            cosine >= ground_truth[rank - 1] - 0.02
            for rank, cosine, ground_truth in hits
        )
        >= 0.9 * n_expected
    )


def test_extra_passes_maintain_recall_on_unclustered_vectors(spark):
    vectors_df, points = random_vectors(spark, 1_500)
    neighbors_df = nearest_neighbors(vectors_df, 3, tolerance=0.02, block_size=96)
    hits, n_expected = check_and_rank_hits(
        neighbors_df, points, points, 3, skip_self=True
    )
    assert (
        sum(
            cosine >= ground_truth[rank - 1] - 0.02
            for rank, cosine, ground_truth in hits
        )
        >= 0.9 * n_expected
    )


def test_duplicate_vectors_are_nearest_neighbors_of_each_other(spark):
    vectors_df, _ = random_vectors(spark, 600)
    duplicates_df = spark.range(1_000, 1_300).select(
        col("id").cast("int"), lit([1.0] * 8)
    )
    neighbors_df = nearest_neighbors(
        vectors_df.union(duplicates_df), 3, tolerance=0.02, block_size=64
    )
    assert neighbors_df.filter("query_id >= 1000 AND cosine > 0.999999").count() == 900


@pytest.mark.parametrize("count", [0, 1, 3])
def test_search_handles_fewer_than_k_vectors(spark, tmp_path, count):
    source_dir = write_sources(
        tmp_path,
        note_vectors=[
            {"note_id": str(n), "embedding": [1.0] * 31 + [n]} for n in range(count)
        ],
        saved_searches=[{"search_id": 1, "embedding": [-1.0] * 32}],
    )
    assert search.vector_search_approx(spark, source_dir).count() == count
    assert search.similar_notes_approx(spark, source_dir).count() == count * (count - 1)


def test_embeddings_cluster_notes_by_theme(spark, medium_dir):
    rows = search.embed_notes(spark, medium_dir).collect()
    note_embeddings = {row.item_id: row.embedding for row in rows if row.kind == "note"}
    assert note_embeddings.keys() == {
        row["note_id"] for row in query(medium_dir, "FROM field_notes")
    }
    embedded_ids = {
        note_id for note_id, embedding in note_embeddings.items() if embedding
    }
    assert embedded_ids == {
        row["note_id"] for row in query(medium_dir, "FROM note_postings")
    }
    note_themes = query(
        medium_dir,
        "SELECT note_id, list(concept) AS themes"
        " FROM note_matches WHERE kind = 'theme' GROUP BY ALL",
    )
    points = np.array([note_embeddings[row["note_id"]] for row in note_themes])
    assert np.allclose(np.linalg.norm(points, axis=1), 1, atol=1e-5)
    nearest_indices = (points @ points.T - 2 * np.eye(len(points))).argmax(axis=1)

    def theme_match_rate(neighbor_indices):
        pairs = zip(note_themes, (note_themes[i] for i in neighbor_indices))
        return np.mean([bool(set(a["themes"]) & set(b["themes"])) for a, b in pairs])

    assert theme_match_rate(nearest_indices) > 3 * theme_match_rate(
        np.random.default_rng(0).permutation(len(note_themes))
    )


def test_semantic_search_finds_notes_with_query_terms(spark, medium_dir):
    hits = collect_sorted_tuples(
        search.semantic_search(spark, medium_dir), "search_id", "note_id"
    )
    keyword_matches = query(
        medium_dir, "SELECT search_id, note_id FROM keyword_scores WHERE score > 2"
    )
    relevant = {tuple(row.values()) for row in keyword_matches}
    assert len(hits) > 500 and sum(hit in relevant for hit in hits) > 0.6 * len(hits)


def test_words_with_shared_context_get_similar_embeddings(spark):
    texts = (
        ["sick stomach dose"] * 5
        + ["queasy stomach dose"] * 5
        + ["price payer budget"] * 9
    )
    corpus_df = spark.createDataFrame(
        [(text.split(),) for text in texts], "terms array<string>"
    )
    model = TextEmbedding.from_table(TextEmbedding.fit(corpus_df, 2).to_table(spark))
    words_df = spark.createDataFrame(
        [(w, [w]) for w in ("sick", "queasy", "price", "new")], ["w", "terms"]
    )
    embeddings = dict(model.transform(words_df).collect())
    assert np.dot(embeddings["sick"], embeddings["queasy"]) > 0.99
    assert (
        abs(np.dot(embeddings["sick"], embeddings["price"])) < 0.01
        and embeddings["new"] is None
    )


def test_embedding_handles_empty_corpus(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, saved_searches=[{"search_id": 1, "query_text": "anything"}]
    )
    assert collect_sorted_tuples(search.embed_notes(spark, source_dir)) == [
        ("search", "1", None)
    ]
    assert search.semantic_search(spark, source_dir).isEmpty()


def test_candidate_neighbor_ranking_bounds_rows_per_task(spark):
    vectors_df, _ = random_vectors(spark, 1_500, size=3)
    with rows_per_task(spark, 2_000):
        neighbors_df = nearest_neighbors(vectors_df, 5, 0.02)
    task_counts_df = neighbors_df.groupBy(input_file_name()).count()
    assert max(collect_sorted_tuples(task_counts_df, "count")) < (600,)
    assert (
        collect_sorted_tuples(neighbors_df.groupBy("query_id").count().drop("query_id"))
        == [(5,)] * 1_500
    )
