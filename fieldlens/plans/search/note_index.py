"""Keyword index over the notes. Text is redacted before indexing, so names are never searchable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldlens.operators.keyword_index import KeywordIndex
from fieldlens.operators.redaction import Redactor
from fieldlens.operators.sizing import spread
from fieldlens.sources.lake import Lake

BATCH_INDEX = "analytics.note_index"
FILTER_ATTRIBUTES = ("hcp_id", "doc_type", "region", "note_date")

_INDEX_COMPONENTS = ("documents", "postings", "terms", "corpus")


def extract_redacted_terms(notes: DataFrame, redactor: Redactor) -> DataFrame:
    """Return each note's redacted ``terms`` and its filter attributes."""
    texts = spread(notes.select("note_id", *FILTER_ATTRIBUTES, "note_text"), "note_id")
    return redactor.terms(texts, "note_id", "note_text")


def index_notes(
    notes: DataFrame,
    redactor: Redactor,
    vocabulary: Sequence[str] | None = None,
    to_store: bool = False,
) -> KeywordIndex:
    """Build a keyword index of the notes, optionally restricted to ``vocabulary``.

    Set ``to_store`` if the index will be persisted rather than searched directly.
    """
    tokenized = extract_redacted_terms(notes, redactor)
    return KeywordIndex.of(tokenized, "note_id", "note_date", vocabulary, to_store)


def store_index(index: KeywordIndex, lake: Lake) -> KeywordIndex:
    """Overwrite the persisted index. Files are sorted by term to enable data skipping."""
    lake.replace_all(
        {
            f"{BATCH_INDEX}_documents": index.documents,
            f"{BATCH_INDEX}_postings": index.postings.sortWithinPartitions("term"),
            f"{BATCH_INDEX}_terms": index.terms.sortWithinPartitions("term"),
            f"{BATCH_INDEX}_corpus": index.corpus,
        }
    )
    return open_index(lake)


def open_index(lake: Lake, table_prefix: str = BATCH_INDEX) -> KeywordIndex:
    """Load the persisted index whose table names start with ``table_prefix``."""
    return KeywordIndex(
        "note_id",
        *lake.read_together(
            *(f"{table_prefix}_{component}" for component in _INDEX_COMPONENTS)
        ),
    )
