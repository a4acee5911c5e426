"""Tests for masked language model pseudo-likelihood scoring and the underlying network."""

import math
import random
from dataclasses import replace
from unittest import mock

import numpy as np
import pytest

from fieldlens.llm import batches
from fieldlens.llm.jobs import fluency_scores
from fieldlens.llm.learning import named_views
from fieldlens.llm.masked_lm import score_documents, train_masked_model
from fieldlens.llm.window_network import WindowNetwork
from tests.llm.support import (
    assert_rows_preserved,
    index_by_doc_id,
    make_docs_df,
    make_edge_case_df,
)

TINY_NETWORK = WindowNetwork(side=3, reach=2, width=2, hidden=4)
SMALL_NETWORK = WindowNetwork(side=17)


def generate_sequential_text(seed, n_words=100):
    """Generate a cyclic word sequence in which each word is predictable from its neighbours."""
    return [f"w{(seed + position) % 20}" for position in range(n_words)]


def reference_log_probability(network, parameters, tokens, position):
    weights = named_views(parameters, network.shapes)
    context_positions = [
        p
        for p in range(position - network.reach, position + network.reach + 1)
        if p != position
    ]
    window = [
        tokens[p] if 0 <= p < len(tokens) else network.n_tokens
        for p in context_positions
    ]
    hidden_state = np.append(
        np.tanh(weights.mixing @ np.append(weights.embeddings[window], 1)), 1
    )
    class_id, member_id = divmod(tokens[position], network.side)
    class_scores = np.exp(weights.classes @ hidden_state)
    member_scores = np.exp(weights.members[class_id] @ hidden_state)
    return math.log(
        class_scores[class_id]
        / class_scores.sum()
        * member_scores[member_id]
        / member_scores.sum()
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_docs_df(
        spark, [" ".join(generate_sequential_text(n, 100 + n)) for n in range(120)]
    )
    return train_masked_model(docs, network=SMALL_NETWORK, batch_size=64)


@pytest.mark.parametrize("n_tokens", [30, 1_000])
def test_gradient_matches_finite_differences(n_tokens):
    rng = np.random.default_rng(0)
    parameters = TINY_NETWORK.initial_parameters(np.ones(9), seed=0).astype(np.float64)
    batch = TINY_NETWORK.padded(
        rng.integers(0, 9, n_tokens), np.array([0, 1, 1, n_tokens])
    )
    gradient = TINY_NETWORK.gradient(parameters, *batch)
    for direction in rng.normal(size=(5, len(parameters))):
        perturbed = (parameters + step * direction for step in (1e-6, -1e-6))
        log_probs_plus, log_probs_minus = (
            TINY_NETWORK.log_probabilities(params, *batch) for params in perturbed
        )
        assert gradient @ direction == pytest.approx(
            (log_probs_minus - log_probs_plus).mean() / 2e-6, rel=1e-5
        )


def test_masked_token_does_not_leak_and_probabilities_sum_to_one():
    tokens = np.array([[4, 7, masked_token, 1] for masked_token in range(9)]).ravel()
    padded_tokens, positions = TINY_NETWORK.padded(tokens, np.arange(0, 37, 4))
    log_probs = TINY_NETWORK.log_probabilities(
        TINY_NETWORK.initial_parameters(np.arange(9), 1), padded_tokens, positions[2::4]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


@pytest.mark.parametrize("shift", [-500, 50, 500])
def test_large_logits_do_not_overflow(shift):
    batch = TINY_NETWORK.padded(np.arange(90) % 9, np.array([0, 90]))
    parameters = TINY_NETWORK.initial_parameters(np.ones(9), seed=0)
    weights = named_views(shifted := parameters.copy(), TINY_NETWORK.shapes)
    weights.classes[..., -1] += shift
    weights.members[..., -1] -= shift
    for compute in (TINY_NETWORK.log_probabilities, TINY_NETWORK.gradient):
        assert compute(shifted, *batch) == pytest.approx(
            compute(parameters, *batch), abs=1e-3
        )


def test_log_likelihood_sums_over_all_tokens(spark, model):
    words = generate_sequential_text(3, 5_000)
    vocabulary = model.vocabulary.to_pylist()
    tokens = [256 + vocabulary.index(word) for word in words] + [ord("w")]
    expected = sum(
        reference_log_probability(SMALL_NETWORK, model.parameters, tokens, p)
        for p in range(5_001)
    )
    row = index_by_doc_id(
        score_documents(make_docs_df(spark, ["w1", " ".join(words) + ", NEW"]), model)
    )[1]
    assert (row.n_tokens, row.log_likelihood) == (
        5_001,
        pytest.approx(expected, rel=1e-3),
    )
    assert row.perplexity == pytest.approx(math.exp(-row.log_likelihood / 5_001))


def test_training_learns_word_order(spark, model):
    words = generate_sequential_text(7, 60)
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, 60))]
    rows = index_by_doc_id(score_documents(make_docs_df(spark, texts), model))
    assert rows[0].perplexity < 2 and rows[1].perplexity > 20


def test_variable_size_token_groups_are_normalized_with_correct_gradient():
    network = replace(TINY_NETWORK, sizes=(1, 1, 2, 1, 3, 4, 1, 7, 10))
    rng = np.random.default_rng(0)
    parameters = rng.normal(
        0, 0.5, len(network.initial_parameters(np.ones(30), seed=0))
    )
    tokens = np.array([[4, 27, masked_token, 1] for masked_token in range(30)]).ravel()
    padded_tokens, positions = network.padded(tokens, np.arange(0, 121, 4))
    log_probs = network.log_probabilities(parameters, padded_tokens, positions[2::4])
    assert np.exp(log_probs).sum() == pytest.approx(1)

    batch = network.padded(rng.integers(0, 30, 1_000), np.array([0, 1_000]))
    gradient = network.gradient(parameters, *batch)
    for direction in rng.normal(size=(5, len(parameters))):
        perturbed = (parameters + step * direction for step in (1e-6, -1e-6))
        log_probs_plus, log_probs_minus = (
            network.log_probabilities(params, *batch) for params in perturbed
        )
        assert gradient @ direction == pytest.approx(
            (log_probs_minus - log_probs_plus).mean() / 2e-6, rel=1e-5
        )


def test_batch_matches_per_position_results_without_slow_numpy_routines():
    network = replace(TINY_NETWORK, sizes=(1, 1, 2, 1, 3, 4, 1, 37, 150))
    rng = np.random.default_rng(0)
    parameters = rng.normal(
        0, 0.5, len(network.initial_parameters(np.ones(200), seed=0))
    )
    padded_tokens, positions = network.padded(
        rng.zipf(1.2, 600) % 200, np.array([0, 250, 600])
    )
    log_probs = [
        network.log_probabilities(parameters, padded_tokens, position)
        for position in positions[:, None]
    ]
    gradients = [
        network.gradient(parameters, padded_tokens, position)
        for position in positions[:, None]
    ]
    with mock.patch.multiple(np, exp2=None, tanh=None, logaddexp=None, unique=None):
        batch_log_probs = network.log_probabilities(
            parameters, padded_tokens, positions
        )
    assert batch_log_probs == pytest.approx(np.ravel(log_probs))
    with mock.patch.multiple(np, exp2=None, unique=None, bincount=None):
        batch_gradient = network.gradient(parameters, padded_tokens, positions)
    assert batch_gradient == pytest.approx(np.mean(gradients, axis=0))


def test_vocabulary_grows_to_include_all_frequent_words(spark):
    words = [f"w{n:03}x" for n in range(200)]
    model = train_masked_model(
        make_docs_df(spark, [" ".join(words)] * 150),
        network=SMALL_NETWORK,
        batch_size=64,
    )
    assert model.vocabulary.to_pylist() == words
    texts = [" ".join(words[100:]), " ".join(random.Random(0).sample(words[100:], 100))]
    rows = index_by_doc_id(score_documents(make_docs_df(spark, texts), model))
    assert rows[0].perplexity < 3 and rows[1].perplexity > 200


def test_rare_words_split_suffix_probability_by_frequency(spark):
    texts = [" ".join(f"w{n}" for n in range(40))] * 20 + ["ax " * 9 + "bx " * 3]
    model = train_masked_model(make_docs_df(spark, texts), network=SMALL_NETWORK)
    eval_texts = [f"w1 {word} w2 {word}" for word in ("ax", "ax", "bx", "unseenx")]
    rows = index_by_doc_id(score_documents(make_docs_df(spark, eval_texts), model))
    log_ratios = [rows[n].log_likelihood - rows[3].log_likelihood for n in range(3)]
    assert log_ratios == pytest.approx(
        [2 * math.log(count) for count in (9, 9, 3)], abs=1e-4
    )
    assert model.rare_uses[ord("x")] == 12


def test_scoring_sends_texts_to_python_once(spark, model):
    with mock.patch.object(
        batches, "valid_text", wraps=batches.valid_text
    ) as valid_text_spy:
        rows = index_by_doc_id(
            score_documents(
                make_docs_df(spark, ["w1 new w2", "w3", "w1 new w2"]), model
            )
        )
    assert valid_text_spy.call_count == 1
    assert [rows[n].n_tokens for n in range(3)] == [3, 1, 3]
    assert rows[0].log_likelihood == rows[2].log_likelihood


@pytest.mark.parametrize("n_learned", [0, 100])
def test_training_and_scoring_handle_edge_case_rows(spark, n_learned):
    docs = make_edge_case_df(spark)
    model = train_masked_model(docs.limit(n_learned), network=SMALL_NETWORK)
    rows = score_documents(docs.selectExpr("*", "'old' AS perplexity"), model).collect()
    assert_rows_preserved(rows, docs)
    for row in rows:
        if row.doc_id in range(4):
            assert (row.n_tokens, row.log_likelihood, row.perplexity) == (0, 0, None)
        else:
            assert row.log_likelihood < 0 and 1 < row.perplexity < math.inf
    assert score_documents(docs.limit(0), model).collect() == []


def test_fluency_job_scores_every_document(spark, small_dir):
    rows = fluency_scores(spark, small_dir).collect()
    assert len(rows) == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert all(-math.inf < row.log_likelihood < 0 for row in rows)
