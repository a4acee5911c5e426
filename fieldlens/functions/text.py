"""Tokenization, term counting and sentence splitting for free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    arrays_zip,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from fieldlens.functions.arrays import bind_once, start_offsets

# Java's character class for Unicode categories L and Nd; it matches faster than their union.
TOKEN_PATTERN = r"\p{javaLetterOrDigit}++"
TOKEN_OR_SEPARATOR_PATTERN = TOKEN_PATTERN + r"|\P{javaLetterOrDigit}++"
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+"


def is_missing(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces. Never returns null."""
    return coalesce(trim(text) == "", lit(True))


def lower_trim(text: Column | str) -> Column:
    """Lowercase and trim text to normalize labels and addresses for comparison."""
    return lower(trim(text))


def tokens(text: Column | str) -> Column:
    """Split text into lowercase runs of Unicode letters and digits; empty array for null."""
    matches = regexp_extract_all(coalesce(text, lit("")), lit(TOKEN_PATTERN), 0)
    return transform(matches, lambda token: lower(token))


def token_set(text: Column | str) -> Column:
    """Return the sorted distinct tokens, so that texts with the same words compare equal."""
    return sort_array(array_distinct(tokens(text)))


def term_counts(terms: Column | str) -> Column:
    """Return each distinct ``term`` in an array with its term frequency, ``tf``.

    Run-length encoding the sorted array keeps the work within the row and avoids a shuffle.
    """

    def count_runs(sorted_terms: Column) -> Column:
        end_markers = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i),
        )
        return bind_once(
            array_compact(end_markers),
            lambda run_ends: transform(
                run_ends,
                lambda end, run_idx: struct(
                    get(sorted_terms, end).alias("term"),
                    (end - coalesce(get(run_ends, run_idx - 1), lit(-1))).alias("tf"),
                ),
            ),
        )

    return bind_once(sort_array(terms), count_runs)


def with_bigrams(words: Column) -> Column:
    """Return the words followed by their bigrams."""

    def append_bigrams(unigrams: Column) -> Column:
        bigrams = transform(
            unigrams, lambda word, i: concat(word, lit(" "), get(unigrams, i + 1))
        )
        return concat(unigrams, array_compact(bigrams))

    return bind_once(words, append_bigrams)


def extract_first_match(words: Column | str, pattern: str) -> Column:
    """Extract group 1 of the first ``pattern`` match on whole, space-joined words, or null."""
    hits = regexp_extract_all(
        array_join(words, " "), lit(f"(?<![^ ]){pattern}(?![^ ])"), 1
    )
    return get(hits, 0)


def sentences(text: Column | str) -> Column:
    """Split text into structs of ``sentence`` and ``start_offset`` (in code points).

    A sentence ends at whitespace that follows a full stop, question mark or exclamation mark.
    """
    spans = regexp_extract_all(text, lit(rf"(?s).+?(?:{SENTENCE_BREAK_PATTERN}|\z)"), 0)
    starts = start_offsets(transform(spans, lambda span: length(span)))
    # Drop the empty string left by a trailing sentence break.
    sentence_texts = array_remove(split(text, SENTENCE_BREAK_PATTERN), "")
    return arrays_zip(sentence_texts.alias("sentence"), starts.alias("start_offset"))
