"""Incremental keyword indexing of streaming field notes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fieldlens.operators.keyword_index import KeywordIndex, add_up_corpus, add_up_terms
from fieldlens.operators.upserts import KeyedTable
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.search.note_index import index_notes, open_index
from fieldlens.session import run_concurrently
from fieldlens.sources.lake import Lake
from fieldlens.streaming.sinks import (
    append_once,
    accumulate_once,
    merge_once,
    run_stream,
)

LIVE_INDEX = "analytics.live_note_index"


def stream_note_index(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    target_lag: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Redact and index incoming notes, and return per-term statistics.

    Postings are append-only, and previously indexed notes are not reprocessed. Search the index
    with :func:`open_live_index`.
    """
    data = Commercial(spark, source_dir)
    lake = Lake(spark, output_dir)
    term_table = _term_table(lake)
    redactor = data.redactor

    def index_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_index = index_notes(batch_df, redactor, to_store=True)
        postings_df = batch_index.postings.sortWithinPartitions("term")
        run_concurrently(
            spark,
            lambda: append_once(
                lake[f"{LIVE_INDEX}_documents"], batch_index.documents, batch_id
            ),
            lambda: append_once(lake[f"{LIVE_INDEX}_postings"], postings_df, batch_id),
            lambda: accumulate_once(
                lake[f"{LIVE_INDEX}_corpus"],
                batch_index.corpus,
                batch_id,
                add_up_corpus,
            ),
            lambda: merge_once(term_table, batch_index.terms, batch_id),
        )

    stream_df = data.sources.stream("field_notes", files_per_batch)
    run_stream(stream_df, index_batch, lake, f"{LIVE_INDEX}_terms", target_lag)
    return term_table.read().withColumnRenamed("last_day", "last_note_date")


def open_live_index(lake: Lake) -> KeywordIndex:
    """Open the current state of the index maintained by the stream."""
    return replace(open_index(lake, LIVE_INDEX), terms=_term_table(lake).read())


def _term_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake[f"{LIVE_INDEX}_terms"], "term", add_up_terms)
