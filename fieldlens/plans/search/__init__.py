"""Keyword, semantic and hybrid search over notes. Each search runs a batch of queries."""

from fieldlens.plans.search.governed import governed_note_search
from fieldlens.plans.search.keywords import (
    build_note_index,
    filtered_search,
    hybrid_search,
    keyword_search,
)
from fieldlens.plans.search.meaning import (
    embed_notes,
    semantic_search,
    similar_notes_approx,
    vector_search,
    vector_search_approx,
)
from fieldlens.plans.search.passages import quote_passage, quote_search_hits
from fieldlens.plans.search.relevance import search_relevance

__all__ = [
    "build_note_index",
    "embed_notes",
    "filtered_search",
    "governed_note_search",
    "hybrid_search",
    "keyword_search",
    "quote_passage",
    "quote_search_hits",
    "search_relevance",
    "semantic_search",
    "similar_notes_approx",
    "vector_search",
    "vector_search_approx",
]
