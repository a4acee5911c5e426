"""Passage retrieval: quote the best-matching sentence with its offset in the redacted note."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_intersect, col, desc, inline, lit, size, struct

from fieldlens.functions.text import sentences, token_set
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.overlap import find_best_overlap
from fieldlens.operators.ranking import first_row_per_group
from fieldlens.operators.sizing import spread
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.search.keywords import keyword_search
from fieldlens.sources.scratch import materialize, self_contained


@self_contained
def quote_passage(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each question, quote the sentence in its prescriber's notes with the most token overlap.

    Ties are broken by the latest note, then by the earliest sentence in it.
    """
    data = Commercial(spark, source_dir)
    group_key = col("hcp_id").alias("group")
    constant_day = lit(0).alias("day")
    hcp_questions = data["rep_questions"].dropna(subset="hcp_id")
    questions = spread(hcp_questions, "question_id").select(
        "question_id",
        group_key,
        token_set("question_text").alias("terms"),
        constant_day,
    )
    notes = lookup_join(
        data.notes,
        hcp_questions.select("hcp_id").distinct(),
        "hcp_id",
        "left_semi",
        "note_id",
    )
    negated_offset = (-col("start_offset")).alias("earliness")
    candidates = _split_redacted_sentences(data, notes).select(
        group_key,
        token_set("sentence").alias("terms"),
        constant_day,
        struct("note_date", "note_id", negated_offset, "sentence").alias("candidate"),
    )
    best_matches = find_best_overlap(questions, candidates, "question_id")
    return best_matches.filter(col("overlap") > 0).select(
        "question_id",
        "candidate.note_id",
        (-col("candidate.earliness")).alias("start_offset"),
        col("candidate.sentence").alias("quote"),
        "overlap",
    )


def quote_search_hits(
    spark: SparkSession, source_dir: str, k: int = 10, index_dir: str | None = None
) -> DataFrame:
    """For each keyword hit, quote the earliest sentence with the most query token overlap."""
    data = Commercial(spark, source_dir)
    searches = data["saved_searches"].select(
        "search_id", token_set("query_text").alias("asked")
    )
    hits = materialize(
        keyword_search(spark, source_dir, k, index_dir).join(searches, "search_id")
    )
    notes = data["field_notes"].join(hits, "note_id", "left_semi")
    passages = lookup_join(
        hits, materialize(_split_redacted_sentences(data, notes)), "note_id", "inner"
    )
    overlap = size(array_intersect("asked", token_set("sentence")))
    best_matches = first_row_per_group(
        passages.withColumn("overlap", overlap),
        ["search_id", "hit_rank"],
        [desc("overlap"), "start_offset"],
    )
    quote = col("sentence").alias("quote")
    return best_matches.select(
        "search_id", "hit_rank", "note_id", "start_offset", quote, "overlap"
    )


def _split_redacted_sentences(data: Commercial, notes: DataFrame) -> DataFrame:
    """Split notes into sentences after redaction, so a title like "Dr." does not end a sentence."""
    redacted = data.redactor.redact(notes, "note_id", "note_text")
    return redacted.select(
        "hcp_id", "note_id", "note_date", inline(sentences("note_text"))
    )
