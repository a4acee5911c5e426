"""Jobs that run the corpus operators on the full tables in a source directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic),
``embeddings`` (vec_id, embedding) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    lit,
    lower,
    lpad,
    size,
)

from fieldlens.functions.arrays import sorted_csv
from fieldlens.llm.chat import build_reply_examples
from fieldlens.llm.frames import in_fold, read_table
from fieldlens.llm.hamming_search import nearest_codes, sign_code
from fieldlens.llm.language_id import identify_language, train_language_model
from fieldlens.llm.license_templates import PHRASES
from fieldlens.llm.licenses import scan_licenses
from fieldlens.llm.masked_lm import score_documents, train_masked_model
from fieldlens.llm.mixing import assign_cyclic_weights, plan_mix
from fieldlens.llm.pieces import encode_pieces, load_vocabulary
from fieldlens.llm.simhash import near_duplicate_groups
from fieldlens.llm.spot_signatures import group_similar_documents
from fieldlens.llm.toxicity import score_toxicity, train_toxicity_model
from fieldlens.operators.sizing import spread

SOURCE_WEIGHTS = (1, 2, 3)
TOXICITY_THRESHOLD = 0.5


def is_toxicity_holdout() -> Column:
    """Flag the 20% of documents whose labels are held out to evaluate the toxicity model."""
    return in_fold("doc_id", 0, folds=5)


def is_language_holdout() -> Column:
    """Flag the 25% of documents held out to evaluate the language identification model."""
    return in_fold("doc_id", 2, folds=4)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity, with the supporting cue words and labelled examples."""
    docs = _read_documents(spark, source_dir)
    labels = read_table(spark, source_dir, "labels").filter(~is_toxicity_holdout())
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id",
        is_toxicity_holdout().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "cues",
        "evidence",
    )


def simhash_groups(
    spark: SparkSession, source_dir: str, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Compute each document's SimHash fingerprint and the minimum id among its near duplicates."""
    docs = _read_documents(spark, source_dir)
    groups = near_duplicate_groups(
        docs, shingle_words=shingle_words, max_distance=max_distance
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def spot_signature_groups(
    spark: SparkSession, source_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Group near-duplicate documents by spot signature similarity."""
    return group_similar_documents(
        _read_documents(spark, source_dir), threshold=threshold
    )


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the licenses that each document names or quotes.

    The base columns summarize matches of the short phrases that explicitly name a license.
    ``labels`` also includes the longer notices, and ``score`` is the highest coverage of any match.
    """
    scanned_df = scan_licenses(_read_documents(spark, source_dir))
    base_matches = F.filter("matches", lambda match: match["template"] < len(PHRASES))
    return scanned_df.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        sorted_csv(col("base.label")).alias("base_labels"),
        sorted_csv(col("matches.label")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def tokenized_documents(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize every document with a SentencePiece model and check that it round-trips."""
    encoded_df = encode_pieces(
        _read_documents(spark, source_dir), load_vocabulary(model_path)
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", n_tokens, "token_ids", "lossless")


def nearest_embeddings(
    spark: SparkSession, source_dir: str, k: int = 10, query_every: int = 20
) -> DataFrame:
    """Find the nearest sign-quantized embeddings for each id divisible by ``query_every``."""
    embeddings = read_table(spark, source_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code("embedding").alias("code"))
    queries = codes.filter(col("vec_id") % query_every == 0)
    return nearest_codes(codes, queries, k, "vec_id").withColumnRenamed(
        "item_id", "vec_id"
    )


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the language of every document, training on those outside the holdout set."""
    train_df = read_table(spark, source_dir, "documents").filter(~is_language_holdout())
    scored_df = identify_language(
        _read_documents(spark, source_dir), train_language_model(train_df)
    )
    held_out = is_language_holdout().alias("held_out")
    return scored_df.select("doc_id", held_out, "lang_pred", "score")


def source_mix(
    spark: SparkSession,
    source_dir: str,
    weights: Sequence[int] = SOURCE_WEIGHTS,
    max_repeats: float = 3.0,
) -> DataFrame:
    """Report the words sampled per document, with ``weights`` assigned to sources round-robin."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "source")
    plan_df = plan_mix(
        docs, assign_cyclic_weights(docs, weights), max_repeats=max_repeats
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def chat_examples(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a training example with a loss mask for every assistant turn in the conversations."""
    return build_reply_examples(read_table(spark, source_dir, "conversations"))


def fluency_scores(spark: SparkSession, source_dir: str, epochs: int = 1) -> DataFrame:
    """Score every document by its pseudo-likelihood under a model trained on the full corpus."""
    docs = _read_documents(spark, source_dir)
    return score_documents(docs, train_masked_model(docs, epochs=epochs)).drop("text")


def _read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spread(
        read_table(spark, source_dir, "documents").select("doc_id", "text"), "doc_id"
    )
