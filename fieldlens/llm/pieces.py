"""SentencePiece encoding and decoding, with large documents distributed across tasks.

A large text is split into chunks at arbitrary character positions. Each chunk yields a small
max-plus transfer matrix from the pieces that may span its start boundary to those that may span its
end boundary. Multiplying the matrices resolves the state at every boundary, after which each chunk
is backtraced independently.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    octet_length,
    pmod,
    posexplode,
    posexplode_outer,
    sequence,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
)

from fieldlens.llm import piece_lattice as lattice
from fieldlens.llm import ragged
from fieldlens.llm.batches import (
    BLOCK_BYTES,
    describe_texts,
    limit_arrow_batch_size,
    map_text_blocks,
    valid_text,
)
from fieldlens.llm.frames import null_to_empty, pack_rows, unpack_rows
from fieldlens.llm.piece_vocabulary import PieceVocabulary
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.ranking import first_row_per_group
from fieldlens.sources.scratch import materialize

DEFAULT_MODEL = "piece_bpe_32k.model"
_COPIES_PER_PART = 64
_CHUNK_TYPE = pa.struct(
    {"text": pa.string(), "before": pa.int32(), "after": pa.int32()}
)
_MATRIX_TYPE = pa.list_(
    pa.struct({"entry": pa.int32(), "leaving": pa.int32(), "score": pa.float64()})
)


def load_vocabulary(model_path: str | None = None) -> PieceVocabulary:
    """Load a model file, by default ``piece_bpe_32k.model`` in the ``TOKENIZER_DIR`` directory.

    Only the submitting machine needs the file; the vocabulary is serialized with the tasks.
    """
    if model_path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a SentencePiece model, or set TOKENIZER_DIR")
    path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    return PieceVocabulary(path.read_bytes())


def encode_pieces(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    text: str = "text",
    giant_bytes: int = 32_768,
    chunk_chars: int = 8_192,
) -> DataFrame:
    """Add each full text's ``token_ids`` and a ``lossless`` flag for whether they round-trip.

    The ids match the SentencePiece library, without BOS or EOS tokens, except that ties between
    equally scored unigram paths may be broken differently. Control strings are encoded as ordinary
    text. A null or empty text has no ids and is lossless. A text is not lossless if the model's
    normalization changes it, as every model does with U+2581. Duplicate rows are preserved.

    Texts larger than ``giant_bytes`` are deduplicated and encoded in chunks of ``chunk_chars``.
    Smaller texts are encoded whole, without a shuffle. Neither setting affects the ids. Large and
    small texts are scanned separately, so ``docs`` should be a materialized table rather than an
    expensive query plan.
    """

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = lattice.encode(vocabulary, vocabulary.normalize(texts))
        lossless = pc.equal(vocabulary.decode(ids, offsets), texts)
        return {"token_ids": ragged.to_lists(ids, offsets), "lossless": lossless}

    is_large = octet_length(null_to_empty(text)) > giant_bytes
    small_docs = pack_rows(docs.filter(~is_large), text=col(text))
    small_docs = describe_texts(
        small_docs, "text", encode_batch, "token_ids array<int>, lossless boolean"
    )

    large_docs = _encode_large_texts(
        docs.filter(is_large), valid_text(text), vocabulary, chunk_chars
    )
    output_cols = "token_ids", "lossless"
    return unpack_rows(small_docs, *output_cols).union(
        unpack_rows(large_docs, *output_cols)
    )


def decode_pieces(
    df: DataFrame, vocabulary: PieceVocabulary, token_ids: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a ``decoded`` text column.

    A null or empty list decodes to an empty string. Control ids, the unknown id, null ids and
    out-of-range ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn("decoded", _decode_ids(col(token_ids), vocabulary))


def _decode_ids(token_ids: Column, vocabulary: PieceVocabulary) -> Column:
    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        ids, offsets = ragged.from_lists(id_lists)
        valid = (ids >= 0) & (ids < vocabulary.size)
        return vocabulary.decode(
            np.where(valid, ids, vocabulary.unknown).astype(np.int32), offsets
        )

    return decode_udf(token_ids)


def _encode_large_texts(
    docs: DataFrame, text: Column, vocabulary: PieceVocabulary, chunk_chars: int
) -> DataFrame:
    """Return the packed rows with their ids, salting heavily duplicated texts to avoid join skew."""
    texts = docs.select(_digest(text).alias("digest"), text.alias("text"))
    hot_keys = materialize(
        texts.groupBy("digest").count().filter(col("count") > _COPIES_PER_PART)
    )
    n_salts = coalesce(ceil(col("count") / _COPIES_PER_PART), lit(1))
    decoded_digest = _digest(_decode_ids(col("token_ids"), vocabulary))
    encoded = (
        lookup_join(
            _encode_in_chunks(texts, vocabulary, chunk_chars),
            hot_keys,
            "digest",
            row_id="place",
        )
        .withColumn("part", explode(sequence(lit(0), n_salts - 1)))
        .groupBy("digest", "part")
        .agg(flatten(_collect_in_chunk_order("ids")).alias("token_ids"))
        .withColumn("lossless", decoded_digest == col("digest"))
    )
    rows = lookup_join(pack_rows(docs, digest=_digest(text)), hot_keys, "digest")
    rows = rows.withColumn("part", pmod(spark_partition_id(), n_salts))
    return rows.join(encoded, ["digest", "part"], "left")


def _encode_in_chunks(
    texts: DataFrame, vocabulary: PieceVocabulary, chunk_chars: int
) -> DataFrame:
    """Return the chunk ``ids`` of each distinct text, keyed by ``digest`` and index ``place``."""

    def split_texts(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            normalized = vocabulary.normalize(block["text"])
            chunks = [
                lattice.split_into_chunks(vocabulary, text, chunk_chars)
                for text in normalized
            ]
            columns = [block["digest"], pa.array(chunks, pa.list_(_CHUNK_TYPE))]
            yield pa.record_batch(columns, ["digest", "chunks"])

    @arrow_udf("array<struct<entry: int, leaving: int, score: double>>")
    def transfer_matrix_udf(chunks: pa.Array) -> pa.Array:
        return pa.array(
            lattice.compute_transfer_matrices(vocabulary, _chunks_from_arrow(chunks)),
            _MATRIX_TYPE,
        )

    @arrow_udf("array<int>")
    def best_states_udf(doc_matrices: pa.Array) -> pa.Array:
        paths = [
            lattice.find_best_states(
                [[tuple(cell.values()) for cell in cells] for cells in matrices]
            )
            for matrices in doc_matrices.to_pylist()
        ]
        return pa.array(paths, pa.list_(pa.int32()))

    @arrow_udf("array<int>")
    def encode_chunk_udf(
        chunks: pa.Array, entry_states: pa.Array, exit_states: pa.Array
    ) -> pa.Array:
        chunk_args = zip(
            _chunks_from_arrow(chunks),
            entry_states.to_pylist(),
            exit_states.to_pylist(),
        )
        chunk_texts = [
            lattice.extract_chunk_text(vocabulary, *args) for args in chunk_args
        ]
        blocks = ragged.slice_by_budget(
            np.array([len(text) for text in chunk_texts]), BLOCK_BYTES
        )
        encoded = (lattice.encode(vocabulary, chunk_texts[block]) for block in blocks)
        return pa.concat_arrays([ragged.to_lists(*result) for result in encoded])

    schema = (
        "digest binary, chunks array<struct<text: string, before: int, after: int>>"
    )
    chunks = map_text_blocks(texts, split_texts, schema)
    chunks = chunks.select("digest", posexplode("chunks").alias("place", "chunk"))
    chunks = first_row_per_group(chunks, ["digest", "place"], ["chunk.before"])

    # Both passes reuse one shuffle of the chunks; only matrices and states are shuffled in between.
    paths = chunks.withColumn("matrix", transfer_matrix_udf("chunk"))
    paths = paths.groupBy("digest").agg(
        _collect_in_chunk_order("matrix").alias("matrices")
    )
    paths = paths.select("digest", best_states_udf("matrices").alias("states"))
    n_chunks = size("states") - 1
    state_pairs = arrays_zip(
        F.slice("states", 1, n_chunks).alias("entry"),
        F.slice("states", 2, n_chunks).alias("leaving"),
    )
    chunk_states = paths.select(
        "digest", posexplode_outer(state_pairs).alias("place", "state")
    )
    ids = encode_chunk_udf("chunk", "state.entry", "state.leaving").alias("ids")
    return chunks.join(chunk_states, ["digest", "place"]).select("digest", "place", ids)


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _chunks_from_arrow(chunks: pa.Array) -> list[lattice.Chunk]:
    return [lattice.Chunk(**fields) for fields in chunks.to_pylist()]


def _collect_in_chunk_order(column: str) -> Column:
    """Collect a document's ``column`` values into an array ordered by chunk index."""
    return sort_array(collect_list(struct("place", column)))[column]
