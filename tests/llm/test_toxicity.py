"""Tests for toxicity scoring and its block-max index. All insults are made-up words."""

import math
import random
from collections import Counter
from unittest import mock

import numpy as np
import pytest

from fieldlens.llm import ragged
from fieldlens.llm.block_max import BlockMaxIndex, SparseRows
from fieldlens.llm.jobs import toxicity_scores
from fieldlens.llm.toxicity import score_toxicity, train_toxicity_model
from fieldlens.sources.scratch import materialize
from tests.llm.support import (
    assert_rows_preserved,
    index_by_doc_id,
    make_docs_df,
    make_edge_case_df,
    generate_text,
)
from tests.support import assert_same_rows, logged_stages, session_settings

INSULTS = ("grobnik", "snarfle", "dweezle", "plonkor")
N_LABELLED = 300


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms, matrix[rows, terms], ragged.lengths_to_offsets((matrix > 0).sum(axis=1))
    )


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def texts():
    insult_suffixes = [
        " ".join(random.Random(n).sample(INSULTS, 2)) * (n % 5 == 0) for n in range(400)
    ]
    return [
        f"{generate_text(n, 40)} {suffix}" for n, suffix in enumerate(insult_suffixes)
    ]


@pytest.fixture(scope="module")
def model(spark, texts):
    valid_labels = [(n, int(n % 5 == 0)) for n in range(N_LABELLED)]
    invalid_labels = [(None, 1), (301, None), (9_999, 1), (0, 1)]
    return train_toxicity_model(
        make_docs_df(spark, texts),
        create_labels_df(spark, valid_labels + invalid_labels),
        k=5,
    )


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_index_search_matches_brute_force_with_ties(block_size):
    rng = np.random.default_rng(block_size)
    items, queries = (rng.integers(-11, 4, (n, 12)).clip(0) for n in (300, 80))
    rows, scores = BlockMaxIndex(to_sparse_rows(items / 4), 12, block_size).search(
        to_sparse_rows(queries / 4), 6
    )
    for dot_products, actual_rows, actual_scores in zip(
        queries @ items.T / 16, rows, scores
    ):
        top_k = np.argsort(-dot_products, kind="stable")[:6]
        assert actual_scores.tolist() == dot_products[top_k].tolist()
        assert (
            actual_rows.tolist()
            == np.where(dot_products[top_k] > 0, top_k, -1).tolist()
        )


def test_index_search_prunes_blocks_that_cannot_reach_top_k():
    index = BlockMaxIndex(to_sparse_rows(np.linspace(1, 0.1, 640)[:, None]), 1)
    with mock.patch.object(
        index, "_score_blocks", wraps=index._score_blocks
    ) as score_blocks_spy:
        rows, _ = index.search(to_sparse_rows(np.ones((1, 1))), 3)
    assert (rows.tolist(), score_blocks_spy.call_count) == ([[0, 1, 2]], 1)


def test_evidence_matches_exact_nearest_neighbours(spark, texts, model):
    term_counts = [Counter(text.split()) for text in texts]
    doc_frequency = Counter(word for counts in term_counts for word in counts)

    def compute_normalized_tfidf(counts):
        idf = {word: 1 + math.log(401 / (1 + doc_frequency[word])) for word in counts}
        weights = {
            word: (1 + math.log(count)) * idf[word] for word, count in counts.items()
        }
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    examples = [
        compute_normalized_tfidf({w: counts[w] for w in INSULTS if w in counts})
        for counts in term_counts[:N_LABELLED]
    ]
    for row in score_toxicity(make_docs_df(spark, texts), model).collect():
        query = compute_normalized_tfidf(term_counts[row.doc_id])
        cosines = [
            sum(query.get(w, 0) * weight for w, weight in e.items()) for e in examples
        ]
        nearest = sorted(range(N_LABELLED), key=lambda n: (-round(cosines[n], 7), n))[
            :5
        ]
        expected = [(n, True, pytest.approx(cosines[n])) for n in nearest if cosines[n]]
        assert list(map(tuple, row.evidence)) == expected
        assert set(row.cues) == set(INSULTS) & set(query)
        assert row.score > 0.8 if row.doc_id % 5 == 0 else row.score < 0.05


def test_words_beyond_max_words_keep_their_document_frequency(spark, texts, model):
    labels = create_labels_df(spark, [(n, int(n % 5 == 0)) for n in range(N_LABELLED)])
    capped_model = train_toxicity_model(
        make_docs_df(spark, texts), labels, k=5, max_words=3
    )
    docs = make_docs_df(spark, [*texts, texts[0], "grobnik", "grobnik neverseen"])
    expected, rows = (
        index_by_doc_id(score_toxicity(docs, m)) for m in (model, capped_model)
    )
    for doc_id, row in rows.items():
        cosines = [neighbour.cosine for neighbour in expected[doc_id].evidence]
        assert [neighbour.cosine for neighbour in row.evidence] == pytest.approx(
            cosines
        )
        assert row.score == pytest.approx(expected[doc_id].score)
    cue_idf, unseen_idf = (
        1 + math.log(401 / (1 + n)) for n in (sum("grobnik" in t for t in texts), 0)
    )
    cosine_ratio = rows[402].evidence[0].cosine / rows[401].evidence[0].cosine
    assert cosine_ratio == pytest.approx(cue_idf / math.hypot(cue_idf, unseen_idf))


def test_near_duplicate_toxic_texts_do_not_create_spurious_cues(spark, texts):
    near_duplicates = [
        f"{texts[0]} {generate_text(1_000, 200)} version{n}" for n in range(100)
    ]
    labels = [
        (n, int(n % 5 == 0 or n >= len(texts)))
        for n in range(len(texts) + len(near_duplicates))
    ]
    model = train_toxicity_model(
        make_docs_df(spark, texts + near_duplicates), create_labels_df(spark, labels)
    )
    assert set(model.weighting.words[: model.weighting.n_cues].to_pylist()) == set(
        INSULTS
    )


def test_all_discriminative_words_become_cues_without_a_cap(spark):
    # These insults are made up for the test.
    insults = [f"grob{n:04}" for n in range(1_200)]
    toxic_texts = [" ".join(random.Random(n).sample(insults, 900)) for n in range(60)]
    docs = make_docs_df(spark, toxic_texts + [generate_text(n, 40) for n in range(120)])
    model = train_toxicity_model(
        docs, create_labels_df(spark, [(n, int(n < 60)) for n in range(180)])
    )
    assert model.weighting.n_cues == len(insults)
    for row in score_toxicity(make_docs_df(spark, insults), model).collect():
        assert row.cues == [row.text] and len(row.evidence) == model.k


def test_detects_insults_at_end_of_long_text(spark, model):
    clean_text = "the of and " * 300_000
    rows = index_by_doc_id(
        score_toxicity(
            make_docs_df(spark, [clean_text, clean_text + " ".join(INSULTS * 9)]), model
        )
    )
    assert rows[0].score < 0.5 < rows[1].score


def test_edge_case_rows_get_baseline_score(spark, model):
    docs = make_edge_case_df(spark)
    rows = score_toxicity(docs.selectExpr("*", "'old' AS score"), model).collect()
    assert_rows_preserved(rows, docs)
    assert len({row.score for row in rows}) == 1 and 0 < rows[0].score < 0.05
    assert not any(row.evidence or row.cues for row in rows)
    assert score_toxicity(docs.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(0, 0), (5, 0)], 0), ([(5, 1)], 1)]
)
def test_training_on_edge_case_rows_with_fewer_than_two_classes(spark, labels, score):
    docs = make_edge_case_df(spark)
    model = train_toxicity_model(
        docs if labels else docs.limit(0), create_labels_df(spark, labels)
    )
    assert {row.score for row in score_toxicity(docs, model).collect()} == {score}


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_dir):
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    held_out = (
        toxicity_scores(spark, large_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01
    assert abs(held_out.score.mean() - held_out.toxic.mean()) < 0.02


def test_texts_without_cues_are_not_shuffled(spark, model):
    texts = [random.Random(n).randbytes(4_000).hex() for n in range(500)]
    texts += [f"{INSULTS[0]} unheard{n}" for n in range(50)]
    docs = materialize(make_docs_df(spark, texts))
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "600"}
    with session_settings(spark, broadcast_conf), logged_stages(spark) as stages:
        scored_rows = score_toxicity(docs, model).select("text", "score").collect()
    assert_same_rows(
        scored_rows, score_toxicity(docs, model).select("text", "score").collect()
    )
    assert sorted(row.text for row in scored_rows) == sorted(texts)
    max_shuffle_bytes = max(
        stage.get("internal.metrics.shuffle.write.bytesWritten", 0) for stage in stages
    )
    assert max_shuffle_bytes < sum(map(len, texts)) / 4
