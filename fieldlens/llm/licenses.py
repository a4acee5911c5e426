"""License detection using a positional inverted index of each template's rarest words.

The index is no larger than the templates, so it is embedded in the query as a literal. A scan makes
two passes over the texts with native Spark expressions, one to count document frequencies and one
to match. Only the counts are shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    exists,
    explode,
    flatten,
    floor,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
)

from fieldlens.functions.arrays import bind_once, nested_literal
from fieldlens.llm.frames import null_to_empty, with_struct_fields
from fieldlens.llm.license_templates import TEMPLATES, WORD_PATTERN, Template

# Number of rarest keywords indexed per template. All must imply the same start position.
INDEXED_WORDS = 2
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_POSTINGS_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, words:"
    " array<struct<word: string, offset: int, key: boolean, weight: double>>>>"
)


def tokenize_license_text(text: Column | str) -> Column:
    """Split text into words, lowercasing only ASCII letters."""
    text = null_to_empty(text)
    # On ASCII text, lower() is equivalent to translate() and much faster.
    is_ascii = octet_length(text) == length(text)
    lowered = when(is_ascii, lower(text)).otherwise(
        translate(text, _UPPER, _UPPER.lower())
    )
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def compute_word_idf(
    docs: DataFrame, text: str = "text", templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the inverse document frequency of each template word over ``docs``."""
    vocabulary = sorted(
        {entry["word"] for template in templates for entry in template.words()}
    )
    terms = array_distinct(
        F.filter(tokenize_license_text(text), lambda word: word.isin(vocabulary))
    )
    # Append an empty-string sentinel to every document to count documents in the same pass.
    terms_df = docs.select(explode(array_append(terms, "")).alias("word"))
    doc_freqs = dict(terms_df.groupBy("word").count().collect())
    n_docs = doc_freqs.get("", 0)
    return {
        word: 1 + math.log((1 + n_docs) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }


def scan_licenses(
    docs: DataFrame,
    text: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = 0.5,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Add ``n_words`` and the license ``matches`` in each text, sorted by position and template.

    A template matches when all its key phrases appear verbatim at their relative offsets and the
    matched words account for at least ``min_coverage`` of its total IDF. Each match contains
    ``start`` (the zero-based word position of the first key phrase), the ``template`` index, its
    ``label`` and the ``coverage``. Matches may overlap. Null text is treated as empty, and
    duplicate rows are kept. ``idf`` defaults to :func:`compute_word_idf` of ``docs``; pass
    precomputed values to scan new rows in a single pass.
    """
    idf = idf or compute_word_idf(docs, text, templates)
    postings_by_rank = _build_rare_word_postings(templates, idf)
    index_terms = sorted({word for postings in postings_by_rank for word in postings})
    lookup = nested_literal(
        [_weighted(template, idf) for template in templates], _TEMPLATES_SCHEMA
    )
    n_templates = max(len(templates), 1)

    def scan(words: Column) -> Column:
        def find_candidates(positions: Column) -> Column:
            starts = [
                _candidate_starts(words, positions, p, n_templates)
                for p in postings_by_rank
            ]
            return sort_array(
                F.filter(reduce(array_intersect, starts), lambda x: x >= 0)
            )

        def verify(candidate: Column) -> Column:
            start = floor(candidate / n_templates).cast("int")
            idx = (candidate % n_templates).cast("int")
            return _match_template(words, start, idx, lookup[idx], min_coverage)

        positions = array_compact(
            transform(words, lambda w, i: when(w.isin(index_terms), i))
        )
        matches = array_compact(
            transform(bind_once(positions, find_candidates), verify)
        )
        return struct(
            size(words).cast("long").alias("n_words"), matches.alias("matches")
        )

    return with_struct_fields(docs, bind_once(tokenize_license_text(text), scan))


def _build_rare_word_postings(
    templates: Sequence[Template], idf: Mapping[str, float]
) -> list[dict]:
    """Build one inverted index per rarity rank, mapping keywords to their templates and offsets."""
    postings_by_rank: list[dict] = [defaultdict(list) for _ in range(INDEXED_WORDS)]
    for template_idx, template in enumerate(templates):
        keywords = [entry for entry in template.words() if entry["key"]]
        keywords.sort(key=lambda entry: -idf[entry["word"]])
        for rank, postings in enumerate(postings_by_rank):
            entry = keywords[rank % len(keywords)]
            postings[entry["word"]].append(
                {"template": template_idx, "offset": entry["offset"]}
            )
    return postings_by_rank


def _weighted(template: Template, idf: Mapping[str, float]) -> dict:
    words = template.words()
    total_idf = sum(idf[entry["word"]] for entry in words)
    weighted_words = [
        entry | {"weight": idf[entry["word"]] / total_idf} for entry in words
    ]
    return {"label": template.label, "words": weighted_words}


def _candidate_starts(
    words: Column, positions: Column, postings: dict, n_templates: int
) -> Column:
    """Return the candidates for each indexed word, encoded as start * n_templates + template."""
    index = nested_literal(postings, _POSTINGS_SCHEMA)

    def get_candidates_at(position: Column) -> Column:
        return transform(
            try_element_at(index, words[position]),
            lambda hit: (position - hit["offset"]).cast("long") * n_templates
            + hit["template"],
        )

    return flatten(array_compact(transform(positions, get_candidates_at)))


def _match_template(
    words: Column,
    start: Column,
    template_idx: Column,
    template: Column,
    min_coverage: float,
) -> Column:
    """Return the match struct for a template at ``start``, or null if it does not match."""

    def build_match(missing_words: Column) -> Column:
        coverage = 1 - aggregate(
            missing_words, lit(0.0), lambda acc, x: acc + x["weight"]
        )
        match = struct(
            start.cast("long").alias("start"),
            template_idx.alias("template"),
            template["label"].alias("label"),
            coverage.alias("coverage"),
        )
        has_all_keywords = ~exists(missing_words, lambda x: x["key"])
        return when(has_all_keywords & (coverage >= min_coverage), match)

    def is_missing(expected: Column) -> Column:
        return ~get(words, start + expected["offset"]).eqNullSafe(expected["word"])

    return bind_once(F.filter(template["words"], is_missing), build_match)
