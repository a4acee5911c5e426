"""Tests for language identification and its byte-level GRU."""

import numpy as np
import pytest

from fieldlens.llm.byte_gru import PAD, ByteGru
from fieldlens.llm.jobs import document_languages
from fieldlens.llm.language_id import identify_language, train_language_model
from tests.llm.support import (
    assert_rows_preserved,
    index_by_doc_id,
    make_docs_df,
    make_edge_case_df,
    generate_text,
)

# Two synthetic languages with equal letter frequencies, so only letter order distinguishes them.
SYLLABLES = {"ab": "abc def ghi", "ba": "cba fed ihg"}


def generate_text_in_language(language, seed, n_words=30):
    return generate_text(seed, n_words, SYLLABLES[language], common="x")


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["ab", "ba", "ab"] * 20
    texts = [
        generate_text_in_language(language, n) for n, language in enumerate(languages)
    ]
    return make_docs_df(
        spark, [*texts, None, "123", "unlabelled"], lang=[*languages, "zz", "zz", None]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, steps=60)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(n_labels=3, hidden=4, seed=0)
    network.parameters = network.parameters.astype(np.float64)
    windows = rng.integers(97, 101, (9, 5))
    labels = np.array([0, 1, 2, 0, 1])
    windows[6:, 0] = PAD

    def compute_loss(perturbation):
        network.parameters += perturbation
        probabilities = network.position_probabilities(windows)[labels, :, np.arange(5)]
        network.parameters -= perturbation
        return -np.log(probabilities.T[windows != PAD]).mean()

    gradient = network.gradient(windows, labels)
    for direction in rng.normal(size=(5, len(gradient))):
        slope = (
            compute_loss(1e-6 * direction) - compute_loss(-1e-6 * direction)
        ) / 2e-6
        assert gradient @ direction == pytest.approx(slope, rel=1e-5)


def test_network_is_bidirectional_and_ignores_padding():
    network = ByteGru(n_labels=2, hidden=4, seed=0)

    def predict_second_position(*window):
        return network.position_probabilities(np.array(window)[:, None])[0, 1, 0]

    baseline = predict_second_position(1, 2, 3)
    assert baseline != predict_second_position(
        9, 2, 3
    ) and baseline != predict_second_position(1, 2, 9)
    assert baseline == pytest.approx(predict_second_position(1, 2, 3, PAD, PAD))


def test_distinguishes_languages_by_letter_order_across_full_text(spark, model):
    mixed_text = f"{generate_text_in_language('ab', 1, 2_000)} {generate_text_in_language('ba', 2, 6_000)}"
    texts = [
        generate_text_in_language("ab", 100),
        generate_text_in_language("ba", 101).upper(),
        mixed_text,
    ]
    rows = index_by_doc_id(identify_language(make_docs_df(spark, texts), model))
    assert model.languages == ["ab", "ba"]
    assert [rows[n].lang_pred for n in range(3)] == ["ab", "ba", "ba"]
    assert rows[2].lang_scores == pytest.approx({"ab": 0.25, "ba": 0.75}, abs=0.04)


def test_handles_edge_case_rows(spark, model):
    docs_df = make_edge_case_df(spark)
    rows = identify_language(docs_df.selectExpr("*", "0 AS lang_pred"), model).collect()
    assert_rows_preserved(rows, docs_df)
    for row in rows:
        if row.doc_id in range(5):
            assert (row.lang_pred, row.score, row.lang_scores) == ("und", 0, {})
        else:
            assert row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1
    assert identify_language(docs_df.limit(0), model).collect() == []


def test_training_is_invariant_to_partitioning_and_duplicates(labelled):
    inputs = labelled, labelled.union(labelled).repartition(5)
    first, second = (
        train_language_model(docs_df, per_language=7, steps=2) for docs_df in inputs
    )
    assert np.array_equal(first.network.parameters, second.network.parameters)


@pytest.mark.parametrize(
    ("kept", "answer"), [("false", ("und", 0)), ("lang = 'ba'", ("ba", 1))]
)
def test_handles_fewer_than_two_languages(spark, labelled, kept, answer):
    result_df = identify_language(
        make_docs_df(spark, ["word"]), train_language_model(labelled.where(kept))
    )
    assert tuple(result_df.select("lang_pred", "score").first()) == answer


def test_held_out_accuracy(spark, medium_dir):
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    held_out_pdf = (
        document_languages(spark, medium_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
        .toPandas()
    )
    assert (
        len(held_out_pdf) > 200
        and (held_out_pdf.lang == held_out_pdf.lang_pred).mean() > 0.98
    )
