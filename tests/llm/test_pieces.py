"""Tests for max-plus scan SentencePiece encoding, using the sentencepiece library as reference."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from fieldlens.llm import piece_lattice as lattice
from fieldlens.llm.jobs import tokenized_documents
from fieldlens.llm.piece_vocabulary import PieceVocabulary
from fieldlens.llm.pieces import decode_pieces, encode_pieces, load_vocabulary
from tests.llm.support import (
    assert_rows_preserved,
    index_by_doc_id,
    make_docs_df,
    make_edge_case_df,
)

FRAGMENTS = [
    "a",
    "in",
    "ter",
    "nation",
    " ",
    " " * 19,
    "-" * 23,
    "=",
    "\n",
    "é",
    "🙂",
    "𝔘",
    "</s>",
]
# Appending this protobuf field to a serialized model sets its type to unigram and keeps its pieces.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def library(vocabulary):
    return SentencePieceProcessor(model_proto=vocabulary.model)


def encode_in_chunks(vocabulary, text, chunk_size):
    chunks = lattice.split_into_chunks(
        vocabulary, vocabulary.normalize(pa.array([text]))[0], chunk_size
    )
    states = lattice.find_best_states(
        lattice.compute_transfer_matrices(vocabulary, chunks)
    )
    chunk_texts = [
        lattice.extract_chunk_text(vocabulary, *args)
        for args in zip(chunks, states, states[1:])
    ]
    return lattice.encode(vocabulary, chunk_texts)[0].tolist()


@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), min_size=1, max_size=60),
    st.integers(32, 70),
)
@settings(deadline=None, database=None, max_examples=150)
def test_chunked_encoding_matches_sentencepiece(
    vocabulary, library, fragments, chunk_size
):
    text = "".join(fragments) or "a"
    assert encode_in_chunks(vocabulary, text, chunk_size) == library.encode(text)


@pytest.mark.parametrize("unit", ["a", "-", " ", "ab", "internationalization"])
def test_repeated_text_with_long_range_dependencies_matches_sentencepiece(
    vocabulary, library, unit
):
    for prefix in ("", "x", "xy"):
        text = prefix + unit * (301 // len(unit))
        assert encode_in_chunks(vocabulary, text, 33) == library.encode(text)


def test_unigram_path_score_matches_sentencepiece(vocabulary):
    unigram = PieceVocabulary(vocabulary.model + UNIGRAM_MODEL_TYPE_PROTO)
    processor = SentencePieceProcessor(model_proto=unigram.model)
    rng = random.Random(0)
    for _ in range(10):
        text = "".join(rng.choices(["a", "in", "ter", "nation", "s"], k=80))
        token_ids = encode_in_chunks(unigram, text, 40)
        assert processor.decode(token_ids) == text
        assert (
            unigram.scores[token_ids].sum()
            == unigram.scores[processor.encode(text)].sum()
        )


def test_max_plus_product_is_associative():
    a, b, c = np.random.default_rng(0).choice([-np.inf, -3, -2, 0], (3, 5, 5))
    left = lattice.max_plus_product(a, b)
    right = lattice.max_plus_product(b, c)
    assert np.array_equal(
        lattice.max_plus_product(left, c), lattice.max_plus_product(a, right)
    )


@pytest.mark.parametrize("giant_bytes", [0, 32_768])
def test_edge_case_rows_round_trip(spark, vocabulary, library, giant_bytes):
    docs = make_edge_case_df(spark)
    conflicting_df = docs.selectExpr("*", "1 AS token_ids")
    encoded_df = encode_pieces(
        conflicting_df, vocabulary, "text", giant_bytes, chunk_chars=999
    )
    rows = decode_pieces(encoded_df, vocabulary).collect()
    assert_rows_preserved(rows, docs)
    for row in rows:
        assert row.token_ids == library.encode(row.text or "")
        assert row.lossless and row.decoded == (row.text or "")


def test_duplicate_oversized_texts_are_all_encoded(spark, vocabulary, library):
    text = "the same long text " * 20
    encoded_df = encode_pieces(
        make_docs_df(spark, [text] * 150), vocabulary, giant_bytes=99, chunk_chars=50
    )
    assert [row.token_ids for row in encoded_df.collect()] == [
        library.encode(text)
    ] * 150


def test_whitespace_marker_is_flagged_lossy_and_empty_input_returns_no_rows(
    spark, vocabulary
):
    docs = make_docs_df(spark, ["a▁b", "a▁b" * 50])
    assert [
        row.lossless for row in encode_pieces(docs, vocabulary, "text", 99).collect()
    ] == [0, 0]
    assert encode_pieces(docs.limit(0), vocabulary).collect() == []


def test_decode_handles_null_special_and_invalid_ids(spark, vocabulary, library):
    word_id = library.piece_to_id("▁the")
    lead_byte_id = library.piece_to_id("<0xC3>")
    rows = [
        (None,),
        ([],),
        ([1, word_id, None, -5, 10**6, 0, word_id, 2],),
        ([lead_byte_id],),
    ]
    decoded_df = decode_pieces(
        spark.createDataFrame(rows, "token_ids array<int>"), vocabulary
    )
    assert [row.decoded for row in decoded_df.collect()] == ["", "", "the the", "�"]


def test_tokenization_job_matches_sentencepiece(spark, medium_dir, library):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    rows = index_by_doc_id(tokenized_documents(spark, medium_dir))
    assert len(rows) == len(docs) and all(row.lossless for row in rows.values())
    assert all(rows[doc.doc_id].token_ids == library.encode(doc.text) for doc in docs)


def test_oversized_texts_are_shuffled_once(
    spark, large_dir, vocabulary, without_broadcasts
):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet").filter(
        "n_chars > 40000"
    )
    encoded_df = encode_pieces(docs, vocabulary).select("doc_id", "token_ids")
    assert encoded_df.collect()
    plan = (
        encoded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert "ReusedExchange" in plan
