"""BM25 search over the redacted notes, standalone or fused with vector search.

With ``index_dir``, a search reads the index that :func:`build_note_index` persisted there. Without
it, a temporary index is built for that search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from fieldlens.operators.joins import lookup_join
from fieldlens.operators.keyword_index import (
    KeywordIndex,
    fuse_rankings,
    collect_query_terms,
)
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.search.meaning import vector_search
from fieldlens.plans.search.note_index import index_notes, open_index, store_index
from fieldlens.sources.lake import Lake

EXACT_FILTER_COLUMNS = ("hcp_id", "doc_type", "region")


def build_note_index(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Redact and tokenise all notes, persist the inverted index, and return its postings.

    Writes ``analytics.note_index_documents``, ``_postings``, ``_terms`` and ``_corpus``.
    """
    data = Commercial(spark, source_dir)
    new_index = index_notes(data["field_notes"], data.redactor, to_store=True)
    index = store_index(new_index, Lake(spark, output_dir))
    postings = lookup_join(index.postings, index.terms, "term", "inner", "note_id")
    return postings.select("note_id", "term", "tf", "doc_len", "df")


def keyword_search(
    spark: SparkSession, source_dir: str, k: int = 10, index_dir: str | None = None
) -> DataFrame:
    """Return the top ``k`` notes for each saved search by BM25 score, ignoring its filters."""
    data = Commercial(spark, source_dir)
    searches = data["saved_searches"].select("search_id", "query_text")
    return load_or_build_index(spark, data, index_dir).search(
        searches, "search_id", "query_text", k
    )


def filtered_search(
    spark: SparkSession, source_dir: str, k: int = 10, index_dir: str | None = None
) -> DataFrame:
    """Return each saved search's top ``k`` notes, filtered by prescriber, type, region and date."""
    data = Commercial(spark, source_dir)
    searches = data["saved_searches"].drop("embedding")
    index = load_or_build_index(spark, data, index_dir)
    return index.search(
        searches, "search_id", "query_text", k, EXACT_FILTER_COLUMNS, is_in_date_range()
    )


def hybrid_search(
    spark: SparkSession,
    source_dir: str,
    k: int = 10,
    depth: int = 50,
    index_dir: str | None = None,
) -> DataFrame:
    """Merge each saved search's top ``depth`` keyword and vector hits by reciprocal rank fusion."""
    rankings = {
        "keyword_rank": keyword_search(spark, source_dir, depth, index_dir),
        "vector_rank": vector_search(spark, source_dir, depth),
    }
    return fuse_rankings(rankings, "search_id", "note_id", k)


def load_or_build_index(
    spark: SparkSession, data: Commercial, index_dir: str | None
) -> KeywordIndex:
    """Load the index from ``index_dir`` if given, or build one for only the saved query terms."""
    if index_dir:
        return open_index(Lake(spark, index_dir))
    query_terms = collect_query_terms(data["saved_searches"], "query_text")
    return index_notes(data["field_notes"], data.redactor, query_terms)


def is_in_date_range() -> Column:
    """Return whether a note is within a search's date range; a null bound is open-ended."""
    note_date = col("note_date")
    return note_date.between(
        coalesce("date_from", note_date), coalesce("date_to", note_date)
    )
