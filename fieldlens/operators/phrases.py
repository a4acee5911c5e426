"""Glossary phrase matching over tokenised text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    levenshtein,
    lit,
    map_from_entries,
    overlay,
    reverse,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from fieldlens.functions.arrays import bind_once, nested_literal
from fieldlens.functions.text import tokens
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.sizing import collect_if_small
from fieldlens.sources.scratch import materialize

_MATCHES_SCHEMA = "array<struct<kind:string,concept:string,position:int,length:int>>"
_PHRASE_LOOKUP_TYPE = (
    "map<string,array<struct<kind:string,concept:string,words:array<string>>>>"
)


class Glossary:
    """Matches business phrases from a table with ``kind``, ``phrase`` and ``concept`` columns.

    A phrase of any length matches wherever its tokens occur consecutively, including nested and
    overlapping matches. A glossary of up to ``max_inline`` phrases is inlined as a map literal,
    which avoids a shuffle; a larger one is joined to the text's n-grams.
    """

    def __init__(self, table: DataFrame, max_inline: int = 2_000):
        phrases = table.select("kind", "concept", tokens("phrase").alias("words"))
        self.table = table
        self._phrases = phrases.filter(size("words") > 0)
        self._inline = collect_if_small(self._phrases, max_inline)

    def with_matches(
        self,
        df: DataFrame,
        row_id: str,
        words: Column,
        kinds: Sequence[str] | None = None,
    ) -> DataFrame:
        """Add a ``matches`` array of ``kind``, ``concept``, 1-based ``position`` and ``length``."""
        if self._inline is None:
            phrases = (
                self._phrases.filter(col("kind").isin(*kinds))
                if kinds
                else self._phrases
            )
            return _match_by_join(df, row_id, words, phrases)
        inline_phrases = [
            phrase for phrase in self._inline if not kinds or phrase.kind in kinds
        ]
        return df.withColumn(
            "matches",
            bind_once(words, lambda text: _match_by_lookup(text, inline_phrases)),
        )

    def corrected(
        self, df: DataFrame, row_id: str, words_col: str, min_length: int = 6
    ) -> DataFrame:
        """Correct the tokens in the array ``words_col`` that are one edit from a glossary word.

        An edit is an insertion, deletion, substitution or adjacent transposition. Transpositions
        take priority, then the lexicographically smallest word. Glossary words shorter than
        ``min_length`` are too ambiguous to use as corrections. Words one edit apart are equal after
        deleting at most one character from each, so an equi-join finds the candidate pairs.
        """
        vocabulary = self._phrases.select(explode("words").alias("word")).distinct()
        max_length = vocabulary.agg(F.max(length("word"))).first()[0] or 0
        row_words = df.select(row_id, explode(array_distinct(words_col)).alias("word"))
        row_words = row_words.filter(
            length("word").between(min_length - 1, max_length + 1)
        )
        unknown_words = (
            row_words.select("word").distinct().join(vocabulary, "word", "left_anti")
        )
        targets = vocabulary.filter(length("word") >= min_length).toDF("target")
        pairs = lookup_join(
            _generate_deletion_variants(unknown_words, "word"),
            _generate_deletion_variants(targets, "target"),
            "form",
            "inner",
        )
        is_transposition = array_contains(
            _transposition_variants(col("target")), col("word")
        )
        corrections = materialize(
            pairs.filter(is_transposition | (levenshtein("word", "target") == 1))
            .groupBy("word")
            .agg(F.min(struct(~is_transposition, "target"))["target"].alias("target"))
        )
        row_corrections = lookup_join(
            row_words, corrections, "word", "inner", row_id
        ).groupBy(row_id)
        row_corrections = row_corrections.agg(
            map_from_entries(collect_set(struct("word", "target"))).alias("_fixes")
        )
        corrected_words = transform(
            words_col, lambda word: coalesce(try_element_at("_fixes", word), word)
        )
        return (
            df.join(row_corrections, row_id, "left")
            .withColumn(words_col, corrected_words)
            .drop("_fixes")
        )


def matched_concepts(*kinds: str) -> Column:
    """Return the distinct concepts in a row's ``matches`` of the given kinds."""
    return array_distinct(_filter_matches_by_kind(kinds)["concept"])


def match_tags(*kinds: str) -> Column:
    """Return the distinct ``kind=concept`` tags in ``matches``, optionally filtered by kind."""
    tags = transform(
        _filter_matches_by_kind(kinds),
        lambda m: concat_ws("=", m["kind"], m["concept"]),
    )
    return sort_array(array_distinct(tags))


def has_match(*kinds: str) -> Column:
    """Return whether a row's ``matches`` include any of the given kinds."""
    return arrays_overlap(col("matches.kind"), lit(list(kinds)))


def matched_kind_concept_pairs() -> Column:
    """Return the distinct (``kind``, ``concept``) pairs in a row's ``matches``."""
    return array_distinct(transform("matches", _kind_concept_pair))


def concept_summaries() -> Column:
    """Return :func:`matched_kind_concept_pairs` with ``n_matches`` and ``first_token`` position."""

    def summarize(pair: Column) -> Column:
        return bind_once(
            F.filter("matches", lambda match: _kind_concept_pair(match) == pair)[
                "position"
            ],
            lambda positions: struct(
                pair["kind"].alias("kind"),
                pair["concept"].alias("concept"),
                size(positions).alias("n_matches"),
                array_min(positions).alias("first_token"),
            ),
        )

    return transform(matched_kind_concept_pairs(), summarize)


def _kind_concept_pair(match: Column) -> Column:
    return struct(match["kind"].alias("kind"), match["concept"].alias("concept"))


def _filter_matches_by_kind(kinds: Sequence[str]) -> Column:
    if not kinds:
        return col("matches")
    return F.filter("matches", lambda match: match["kind"].isin(*kinds))


def _generate_deletion_variants(df: DataFrame, word_col: str) -> DataFrame:
    """Explode each word into one row per ``form`` with at most one character deleted."""
    positions = sequence(lit(1), length(word_col) + 1)
    variants = transform(positions, lambda pos: overlay(word_col, lit(""), pos, 1))
    return df.withColumn("form", explode(array_distinct(variants)))


def _transposition_variants(word: Column) -> Column:
    positions = sequence(lit(1), length(word))
    return transform(
        positions, lambda pos: overlay(word, reverse(substring(word, pos, 2)), pos)
    )


def _match_struct(phrase: Column, index: Column) -> Column:
    return struct(
        phrase["kind"].alias("kind"),
        phrase["concept"].alias("concept"),
        (index + 1).alias("position"),
        size(phrase["words"]).alias("length"),
    )


def _match_by_lookup(text: Column, phrases: Sequence[Row]) -> Column:
    by_first_word = defaultdict(list)
    for phrase in phrases:
        by_first_word[phrase.words[0]].append(phrase.asDict())
    phrase_lookup = nested_literal(by_first_word, _PHRASE_LOOKUP_TYPE)

    def matches_at(index: Column) -> Column:
        matched_phrases = F.filter(
            try_element_at(phrase_lookup, get(text, index)),
            lambda phrase: F.slice(text, index + 1, size(phrase["words"]))
            == phrase["words"],
        )
        return transform(matched_phrases, lambda phrase: _match_struct(phrase, index))

    start_indices = transform(
        text, lambda word, index: when(word.isin(list(by_first_word)), index)
    )
    return flatten(transform(array_compact(start_indices), matches_at))


def _match_by_join(
    df: DataFrame, row_id: str, words: Column, phrases: DataFrame
) -> DataFrame:
    max_phrase_length = phrases.agg(F.max(size("words"))).first()[0] or 1

    def generate_ngrams(text: Column) -> Column:
        def ngrams_at(_word: Column, start: Column) -> Column:
            lengths = sequence(
                lit(1), least(lit(max_phrase_length), size(text) - start)
            )
            return transform(
                lengths, lambda n: struct(start, F.slice(text, start + 1, n))
            )

        return flatten(transform(text, ngrams_at))

    ngrams = df.select(
        row_id, inline(bind_once(words, generate_ngrams)).alias("index", "words")
    )
    match = _match_struct(struct("kind", "concept", "words"), col("index"))
    row_matches = (
        lookup_join(ngrams, phrases, "words", "inner", row_id)
        .groupBy(row_id)
        .agg(collect_list(match).alias("matches"))
    )
    matches = coalesce("matches", nested_literal([], _MATCHES_SCHEMA))
    return df.join(row_matches, row_id, "left").withColumn("matches", matches)
