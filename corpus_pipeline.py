"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the source directory.
Every stage but the last preserves its input columns, whatever their names. The filters treat
duplicate rows identically, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from fieldlens.llm.frames import pack_rows, read_table, unpack_rows
from fieldlens.llm.jobs import (
    SOURCE_WEIGHTS,
    TOXICITY_THRESHOLD,
    is_language_holdout,
    is_toxicity_holdout,
)
from fieldlens.llm.language_id import identify_language, train_language_model
from fieldlens.llm.mixing import assign_cyclic_weights, mix_sources
from fieldlens.llm.pieces import encode_pieces, load_vocabulary
from fieldlens.llm.simhash import drop_near_duplicates
from fieldlens.llm.toxicity import score_toxicity, train_toxicity_model
from fieldlens.operators.sizing import spread
from fieldlens.sources.scratch import materialize

# Set below 0.5 so that documents with long quotations in a second language are kept.
MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for a trained language.

    Null texts and texts with no letters are dropped. A null ``lang`` only excludes a row from
    training. If there are no usable training rows, all documents are kept.
    """
    model = train_language_model(docs.filter(~is_language_holdout()))
    if not model.languages:
        return docs
    scored_df = identify_language(_pack_texts(docs), model)
    return unpack_rows(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE))


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents classified as toxic based on their nearest labelled neighbours.

    Training examples are the rows of ``docs`` labelled in the ``labels`` table. Null and empty
    texts score like any text with no cue words. With no toxic examples, all documents are kept.
    """
    labels_df = read_table(spark, source_dir, "labels").filter(~is_toxicity_holdout())
    scored_df = score_toxicity(_pack_texts(docs), train_toxicity_model(docs, labels_df))
    return unpack_rows(scored_df.filter(col("score") < TOXICITY_THRESHOLD))


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Deduplicate by SimHash, keeping the lowest id in each near-duplicate cluster.

    Clusters are connected components of fingerprints within Hamming distance 3. Null and empty
    texts form one cluster. Duplicate rows are kept once, null ids sort last, and dissimilar texts
    that share an id are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source's share of words matches its weight.

    A document appears at most three times. A null source sorts last, and null text has zero words.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and flag whether they round-trip.

    Every copy of a document is encoded. Null and empty texts produce no token ids.
    """
    encoded_df = encode_pieces(docs, load_vocabulary())
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_dedup", drop_copies),
    ("mix_sources", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_texts(docs: DataFrame) -> DataFrame:
    return pack_rows(spread(docs, "doc_id"), text=col("text"))
