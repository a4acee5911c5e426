"""Word tokenization for batches of texts, and word counts over a corpus.

A word is a maximal run of Unicode letters, marks and numbers, in lower case.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, floor, lit, log2, md5, unhex

from fieldlens.llm import ragged
from fieldlens.llm.batches import map_text_blocks
from fieldlens.llm.frames import null_to_empty
from fieldlens.operators.joins import prefilter_by_keys, prefilter_complement
from fieldlens.sources.scratch import materialize

# Replacing non-ASCII separators with spaces lets each byte be classified as word or separator.
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
_PREFIX_MASKS = np.array([256**size - 1 for size in range(9)], np.uint64)
# Number of per-batch count rows a task buffers before aggregating and emitting them to Spark.
_COUNT_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words in text order, stored as indices (``codes``) into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize an array of texts, which must not contain nulls."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR_PATTERN, " "
        )
        data, bounds = ragged.from_bytes(normalized)
        # Prefix each text with a space as a delimiter; trailing padding keeps 8-byte reads in bounds.
        bounds, data = bounds.tolist(), memoryview(data)
        buffer = b" ".join(
            [b"", *(data[a:b] for a, b in zip(bounds, bounds[1:])), b" " * 8]
        )
        in_word = np.frombuffer(buffer.translate(_IS_WORD_BYTE), bool)
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        offsets = (
            word_bounds.searchsorted(bounds + np.arange(len(bounds)), "right") // 2
        )
        return cls(*_dictionary_encode(buffer, word_bounds), offsets)

    def bags(
        self, word_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's bag of words as (text index, word code, count) arrays, sorted by text.

        ``word_mask`` is indexed by word code and selects the words to include; the default is all.
        """
        vocab_size = max(len(self.distinct), 1)
        pairs = ragged.parent_indices(self.offsets) * vocab_size + self.codes
        if word_mask is not None:
            pairs = pairs[word_mask[self.codes]]
        pairs, counts = np.unique(pairs, return_counts=True)
        return *np.divmod(pairs, vocab_size), counts

    def places_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each distinct word's index in a duplicate-free ``vocabulary``, or -1 if absent."""
        # Build the hash table on the batch's words so it stays small for any vocabulary size.
        codes = (
            pc.index_in(vocabulary, value_set=self.distinct).fill_null(-1).to_numpy()
        )
        matched = np.flatnonzero(codes >= 0)
        vocab_indices = np.full(len(self.distinct), -1, np.int32)
        vocab_indices[codes[matched]] = matched
        return vocab_indices


def _dictionary_encode(
    buffer: bytes, word_bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words and each word's code, given alternating start and end offsets.

    Integers hash faster than strings, so words of up to eight bytes are read as uint64 keys. Longer
    words get a sequential ID shifted left by one byte. The two kinds of key cannot collide because
    no word starts with a zero byte.
    """
    starts = word_bounds[::2]
    lengths = word_bounds[1::2] - word_bounds[::2]
    segments = ragged.to_bytes(
        np.frombuffer(buffer, np.uint8), np.append(word_bounds, len(buffer))
    )
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    keys = uint64_view[starts] & _PREFIX_MASKS.take(lengths, mode="clip")
    long_indices = np.flatnonzero(lengths > 8)
    long_word_ids = (
        segments.take(2 * long_indices).dictionary_encode().indices.to_numpy()
    )
    keys[long_indices] = long_word_ids.astype(np.uint64) << 8
    codes, distinct_keys = pd.factorize(keys, size_hint=len(keys) // 4)
    segment_by_code = np.empty(len(distinct_keys), np.intp)
    segment_by_code.put(codes, np.arange(0, len(word_bounds), 2))
    return segments.take(segment_by_code).cast(pa.string()), codes


def count_words(df: DataFrame, *flag_cols: str) -> DataFrame:
    """Count the occurrences (``n_uses``) and documents (``n_docs``) of each ``word`` in ``text``.

    For each boolean column in ``flag_cols``, a column of the same name counts the flagged rows that
    contain the word. Counts are pre-aggregated per batch and per task before the shuffle.
    """
    count_cols = ["n_uses", "n_docs", *flag_cols]

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedTexts.of(batch["text"])
        text_indices, codes, _ = words.bags()
        flag_masks = [
            batch[flag].fill_null(False).to_numpy(zero_copy_only=False)
            for flag in flag_cols
        ]
        code_arrays = [
            words.codes,
            codes,
            *(codes[mask[text_indices]] for mask in flag_masks),
        ]
        totals = [
            np.bincount(array, minlength=len(words.distinct)) for array in code_arrays
        ]
        return pa.record_batch([words.distinct, *totals], ["word", *count_cols])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered, n_buffered = [], 0
        for batch_counts in map(count_batch, batches):
            buffered.append(batch_counts)
            if (n_buffered := n_buffered + len(batch_counts)) >= _COUNT_BATCH_SIZE:
                yield _sum_by_word(buffered)
                buffered, n_buffered = [], 0
        if n_buffered:
            yield _sum_by_word(buffered)

    schema = ", ".join(["word string", *(f"{name} long" for name in count_cols)])
    partial_counts_df = map_text_blocks(
        df.select("text", *flag_cols), count_partition, schema
    )
    return partial_counts_df.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )


def _sum_by_word(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    words, *counts = pa.concat_batches(batches).columns
    encoded = words.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    sums = [np.bincount(codes, column.to_numpy()).astype(np.int64) for column in counts]
    return pa.record_batch([encoded.dictionary, *sums], batches[0].schema)


def with_word_sum(
    docs_df: DataFrame,
    text: str,
    output_col: str,
    select_words: Callable[[TokenizedTexts], tuple[np.ndarray, np.ndarray, np.ndarray]],
    lookup_df: DataFrame,
    term_expr: Column,
    describe: Callable[[DataFrame], DataFrame],
    sparse: bool = False,
) -> DataFrame:
    """Return ``docs_df`` with the columns from ``describe`` and each text's sum of ``term_expr``.

    The sum covers the subset of :meth:`TokenizedTexts.bags` returned by ``select_words``.
    ``term_expr`` can reference the word's ``count`` in the text and its columns in ``lookup_df``,
    which are null for unmatched words. The lookup table is joined on ``word``, so it may be of any
    size. Set ``sparse`` if few texts contain selected words: the remaining rows then bypass the
    shuffle that joins the sums back to the documents.
    """

    def extract_word_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indices, codes, counts = select_words(
                words := TokenizedTexts.of(batch["text"])
            )
            columns = [
                batch["digest"].take(text_indices),
                words.distinct.take(codes),
                counts,
            ]
            yield pa.record_batch(columns, ["digest", "word", "count"])

    join_key = f"_{uuid.uuid4().hex}"
    digest = unhex(md5(null_to_empty(text)))
    texts_df = docs_df.select(digest.alias("digest"), col(text).alias("text"))
    counts_df = map_text_blocks(
        texts_df, extract_word_counts, "digest binary, word string, count long"
    )
    # Identical texts share a digest, so deduplicate to count their words only once.
    terms_df = counts_df.join(lookup_df, "word", "left").distinct()
    sums_df = terms_df.groupBy(col("digest").alias(join_key)).agg(
        F.sum(term_expr).alias(output_col)
    )
    # Heavily duplicated texts skew the join. Spark can only split the skewed partitions if the join
    # is separate from the aggregation, so materialize the sums first.
    sums_df = materialize(sums_df)
    keyed_df = docs_df.withColumn(join_key, digest)
    candidates_df = (
        prefilter_by_keys(keyed_df, sums_df, join_key) if sparse else keyed_df
    )
    joined_df = describe(candidates_df).join(sums_df, join_key, "left").drop(join_key)
    joined_df = joined_df.withColumn(output_col, coalesce(output_col, lit(0.0)))
    if not sparse:
        return joined_df
    unmatched_df = describe(prefilter_complement(keyed_df, sums_df, join_key)).drop(
        join_key
    )
    return joined_df.union(unmatched_df.withColumn(output_col, lit(0.0)))


def most_common_words(
    counts_df: DataFrame, count_col: str, limit: int
) -> dict[str, int]:
    """Return the top ``limit`` words by descending ``count_col``, breaking ties by ascending word.

    A histogram first finds a lower bound on their counts to filter by. Without it, every task would
    send its own top ``limit`` words.
    """
    bucket = floor(8 * log2(count_col))
    min_bucket = cumulative_words = 0
    for min_bucket, n_words in sorted(
        counts_df.groupBy(bucket).count().collect(), reverse=True
    ):
        if (cumulative_words := cumulative_words + n_words) >= limit:
            break
    frequent_df = counts_df.where(bucket >= min_bucket).select("word", count_col)
    return dict(frequent_df.orderBy(desc(count_col), "word").take(limit))
