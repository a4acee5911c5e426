"""Redaction of PII embedded in free text, which column-level masking does not cover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    lit,
    lower,
    regexp_extract_all,
    transform,
    when,
)

from fieldlens.functions.arrays import bind_once
from fieldlens.functions.measures import or_zero
from fieldlens.functions.pii import MASK, count_identifiers, hide_identifiers
from fieldlens.functions.text import TOKEN_OR_SEPARATOR_PATTERN, token_set, tokens
from fieldlens.operators.joins import broadcast_if_small, lookup_join
from fieldlens.sources.scratch import materialize


class OwnerWordLookup:
    """Per-owner lookup of words, such as name tokens, to search for in that owner's texts.

    ``words`` must have the ``owner`` column and a ``word`` column. Each owner's words are collected
    into an array and joined to their texts. For owners with more than ``max_inline`` words, no such
    array is built: their texts are tokenised and joined to the words instead.
    """

    def __init__(self, words: DataFrame, owner: str, max_inline: int = 64):
        self.owner = owner
        self._inline = words.select(owner, "word")
        self._crowded_owners = self._crowded_words = None
        if _find_owners_over_limit(self._inline, owner, max_inline).isEmpty():
            return
        distinct_words = materialize(self._inline.distinct())
        self._crowded_owners = owners_over_limit = materialize(
            _find_owners_over_limit(distinct_words, owner, max_inline)
        )
        self._crowded_words = materialize(
            lookup_join(distinct_words, owners_over_limit, owner, "left_semi", "word")
        )
        self._inline = lookup_join(
            distinct_words, owners_over_limit, owner, "left_anti", "word"
        )

    def attach(
        self, df: DataFrame, row_id: str, text: Column, skewed: bool = True
    ) -> DataFrame:
        """Add ``own_words``, containing at least the owner's words that are tokens of ``text``.

        Pass ``skewed=False`` to skip hot-key detection when every owner has few rows.
        """
        word_arrays = self._inline.groupBy(self.owner).agg(
            collect_set("word").alias("own_words")
        )
        if skewed:
            joined = lookup_join(df, word_arrays, self.owner, row_id=row_id)
        else:
            joined = df.join(broadcast_if_small(word_arrays), self.owner, "left")
        if self._crowded_owners is None:
            return joined.withColumn("own_words", coalesce("own_words", array()))
        matched_words = materialize(self._found_by_join(df, row_id, text))
        return (
            joined.join(broadcast_if_small(matched_words), [self.owner, row_id], "left")
            .withColumn("own_words", coalesce("own_words", "_found", array()))
            .drop("_found")
        )

    def _found_by_join(self, df: DataFrame, row_id: str, text: Column) -> DataFrame:
        over_limit_df = lookup_join(
            df, self._crowded_owners, self.owner, "left_semi", row_id
        )
        row_tokens = over_limit_df.select(
            self.owner, row_id, explode(token_set(text)).alias("word")
        )
        matched_words = lookup_join(
            row_tokens, self._crowded_words, [self.owner, "word"], "left_semi", row_id
        )
        return matched_words.groupBy(self.owner, row_id).agg(
            collect_set("word").alias("_found")
        )


class Redactor:
    """Masks emails and names with honorifics, then every token of the text owner's known names.

    ``people`` may have multiple rows per ``owner``; the names from all of them are masked.
    """

    def __init__(self, people: DataFrame, owner: str, name: str):
        name_tokens = people.select(owner, explode(tokens(name)).alias("word"))
        self.names = OwnerWordLookup(name_tokens, owner)

    def redact(
        self, df: DataFrame, row_id: str, text: str, skewed: bool = True
    ) -> DataFrame:
        """Redact ``text``, counting pattern matches (``n_pattern``) and name tokens (``n_known``)."""
        masked_text = col("_rest")
        # Set name tokens to null so that array_join replaces them with the mask.
        segments = transform(
            regexp_extract_all(masked_text, lit(TOKEN_OR_SEPARATOR_PATTERN), 0),
            lambda segment: when(~array_contains("own_words", lower(segment)), segment),
        )
        output_cols = {
            text: coalesce(array_join("_pieces", "", MASK), masked_text),
            "n_pattern": or_zero(count_identifiers(col(text))),
            "n_known": or_zero(
                array_size(F.filter("_pieces", lambda segment: segment.isNull()))
            ),
        }
        return (
            self._with_names(df, row_id, text, skewed)
            .withColumn(
                "_pieces", when(_may_contain_owner_words(masked_text), segments)
            )
            .withColumns(output_cols)
            .drop("_rest", "_pieces", "own_words")
        )

    def terms(self, df: DataFrame, row_id: str, text: str) -> DataFrame:
        """Replace ``text`` with ``terms``, the tokens that would remain after :meth:`redact`."""
        non_name_tokens = F.filter(
            tokens("_rest"), lambda token: ~array_contains("own_words", token)
        )
        with_names_df = self._with_names(df, row_id, text, skewed=True)
        return with_names_df.withColumn("terms", non_name_tokens).drop(
            text, "_rest", "own_words"
        )

    def _with_names(
        self, df: DataFrame, row_id: str, text: str, skewed: bool
    ) -> DataFrame:
        # A pattern match can end mid-word, so search for names after masking the patterns.
        masked_text = hide_identifiers(col(text))
        return self.names.attach(df, row_id, masked_text, skewed).withColumn(
            "_rest", masked_text
        )


def _find_owners_over_limit(words: DataFrame, owner: str, limit: int) -> DataFrame:
    return words.groupBy(owner).count().filter(col("count") > limit).select(owner)


def _may_contain_owner_words(text: Column) -> Column:
    """Return a cheap substring prefilter, with no false negatives, to avoid tokenising most texts.

    Texts containing a capital sigma always pass, because it is the only letter that can be
    lowercased differently in the full text than in a single token.
    """
    has_substring = bind_once(
        lower(text),
        lambda lower_text: exists("own_words", lambda w: lower_text.contains(w)),
    )
    return has_substring | text.contains("Σ")
