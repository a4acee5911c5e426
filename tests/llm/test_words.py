"""Tests for word tokenization and word counts."""

from collections import Counter
from unittest import mock

import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldlens.llm.words import TokenizedTexts, count_words
from tests.llm.support import make_docs_df


@given(st.lists(st.text("aB1 .\né—Ж́字", max_size=12), min_size=1, max_size=6))
@settings(deadline=None, database=None, max_examples=60)
def test_tokenization_matches_reference_regex(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts])[1:])
    flat_words = tokenized.distinct.take(tokenized.codes).to_pylist()
    words_per_text = [
        flat_words[start:stop]
        for start, stop in zip(tokenized.offsets, tokenized.offsets[1:])
    ]
    assert words_per_text == [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()) for text in texts
    ]


def test_count_words_aggregates_all_rows(spark):
    docs = make_docs_df(spark, ["a b a", None, "B", "b", ""]).selectExpr(
        "text", "doc_id = 2 AS flagged"
    )
    actual = Counter(map(tuple, count_words(docs, "flagged").collect()))
    assert actual == Counter([("a", 2, 1, 0), ("b", 3, 3, 1)])


def test_vocabulary_lookup_hashes_only_the_words_in_the_block():
    tokenized = TokenizedTexts.of(pa.array(["w7 new w0 w7"]))
    vocabulary = [f"w{n}" for n in range(1_000)]
    with mock.patch.object(pc, "index_in", wraps=pc.index_in) as index_in_spy:
        assert tokenized.places_in(pa.array(vocabulary)).tolist() == [7, -1, 0]
    assert len(index_in_spy.call_args.kwargs["value_set"]) == 3
    assert tokenized.places_in(pa.array([], pa.string())).tolist() == [-1, -1, -1]


def test_words_differing_by_one_byte_do_not_collide_at_any_length():
    words = [
        stem * length + suffix
        for length in range(18)
        for stem in "aé"
        for suffix in "ab1"
    ]
    tokenized = TokenizedTexts.of(pa.array([*words, "", "\x00".join(words), "!"]))
    assert tokenized.distinct.to_pylist() == list(dict.fromkeys(words))
    assert tokenized.distinct.take(tokenized.codes).to_pylist() == words * 2
    n_words = len(words)
    assert tokenized.offsets.tolist() == [
        *range(n_words + 1),
        n_words,
        2 * n_words,
        2 * n_words,
    ]


@pytest.mark.parametrize("n_words, sizes", [(3, [8]), (100_000, [6, 2])])
def test_map_side_aggregation_uses_bounded_memory(spark, n_words, sizes):
    with mock.patch("fieldlens.llm.words.map_text_blocks") as mock_map_text_blocks:
        count_words(
            make_docs_df(spark, [""]).selectExpr("text", "true AS flagged"), "flagged"
        )
    words = [f"w{n}" for n in range(n_words)]
    block = pa.record_batch(
        {"text": [" ".join(words * 2), "w0"], "flagged": [True, False]}
    )
    batches = list(mock_map_text_blocks.call_args.args[1](iter([block] * 8)))
    assert len(batches) == len(sizes)
    for batch, n_blocks in zip(batches, sizes):
        first_row, *other_rows = zip(*batch.to_pydict().values())
        assert first_row == ("w0", 3 * n_blocks, 2 * n_blocks, n_blocks)
        assert other_rows == [
            (word, 2 * n_blocks, n_blocks, n_blocks) for word in words[1:]
        ]
