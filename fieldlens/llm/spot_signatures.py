"""Near-duplicate detection on document prose using SpotSigs (Theobald, Siddharth and Paepcke, 2008).

A signature is a stop word (the anchor) plus the chain of content words that follows it. Boilerplate
such as menus, tables and advertisements has few anchors, so it barely affects a document's
signature set. Everything is implemented with native Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    ln,
    lower,
    lpad,
    md5,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    sort_array,
    transform,
    unhex,
    when,
    xxhash64,
)

from fieldlens.functions.arrays import bind_once
from fieldlens.llm.frames import null_to_empty
from fieldlens.operators.components import connected_components
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.ranking import first_row_per_group
from fieldlens.sources.scratch import materialize

# Articles, auxiliaries, conjunctions and prepositions of English, German, French and Spanish.
ANCHORS = tuple("""
    a an and are as at be by for from had has have in is it of on that the this to was were with
    als auf das dem den der des die ein eine für im ist mit nicht sich sind und von zu
    au avec dans de du en est et la le les par pas pour que qui sont sur un une
    al con del el es las lo los no para por se su una y
    """.split())

SIGNATURE_BITS = 48
_WORD_PATTERN = r"[\p{javaLetterOrDigit}\p{M}]++"
_EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSignatureExtractor:
    """Extracts chains of ``chain_length`` content words, taking every ``spacing``-th after an anchor."""

    anchors: Sequence[str] = ANCHORS
    chain_length: int = 2
    spacing: int = 1

    def signatures(self, text: Column | str) -> Column:
        """Return the sorted, distinct 48-bit signatures of the full text; never null or empty.

        Words are lowercased runs of letters and digits, and a content word is any non-anchor word.
        Chains are truncated at the end of the text. If a text has no anchors, every word starts a
        chain. If it has no words, its hash is its only signature. Null is treated as empty text.
        """
        text = null_to_empty(text)

        def hash_words(words: Column) -> Column:
            content_words = F.filter(words, lambda word: ~word.isin(*self.anchors))
            return bind_once(
                content_words, lambda content_words: hash_chains(words, content_words)
            )

        def hash_chains(words: Column, content_words: Column) -> Column:
            anchor_positions = transform(
                words, lambda word, pos: when(word.isin(*self.anchors), pos)
            )
            # Anchor j is at position pos, so pos - j content words precede it.
            anchored = transform(
                array_compact(anchor_positions),
                lambda pos, j: self._chain(words[pos], content_words, pos - j),
            )
            unanchored = transform(
                words, lambda word, pos: self._chain(word, words, pos + 1)
            )
            return (
                when(F.size(content_words) < F.size(words), anchored)
                .when(F.size(words) > 0, unanchored)
                .otherwise(array(_signature_hash(text)))
            )

        words = regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
        return sort_array(array_distinct(bind_once(words, hash_words)))

    def _chain(self, anchor: Column, content_words: Column, offset: Column) -> Column:
        steps = range(self.spacing - 1, self.chain_length * self.spacing, self.spacing)
        return _signature_hash(
            anchor, *(get(content_words, offset + step) for step in steps)
        )


def add_signatures(
    docs: DataFrame,
    text: str = "text",
    extractor: SpotSignatureExtractor = SpotSignatureExtractor(),
) -> DataFrame:
    """Add a ``signatures`` column computed from the full text; equal texts get equal signatures."""
    return docs.withColumn("signatures", extractor.signatures(text))


def signatures_to_hex(signatures: Column | str) -> Column:
    """Encode a signature set as one string, with 12 lowercase hex digits per signature."""
    hex_strings = transform(
        signatures, lambda sig: lpad(F.hex(sig), SIGNATURE_BITS // 4, "0")
    )
    return lower(array_join(hex_strings, ""))


def length_bucket(size: Column, threshold: float) -> Column:
    """Return the bucket for a set size. Sets that meet ``threshold`` are at most one bucket apart."""
    return floor(ln(size) / (_EPSILON - math.log(threshold)))


def jaccard_similarity(left: Column, right: Column, threshold: float = 0.0) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``threshold``.

    The intersection is skipped if the set sizes alone rule out reaching the threshold.
    """
    sizes = F.size(left), F.size(right)
    sizes_compatible = least(*sizes) >= (threshold - _EPSILON) * greatest(*sizes)

    def jaccard(overlap: Column) -> Column:
        similarity = overlap / (sizes[0] + sizes[1] - overlap)
        return when(similarity >= threshold, similarity).otherwise(0.0)

    return when(
        sizes_compatible, bind_once(F.size(array_intersect(left, right)), jaccard)
    ).otherwise(0.0)


def group_similar_documents(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    threshold: float = 0.8,
    extractor: SpotSignatureExtractor = SpotSignatureExtractor(),
) -> DataFrame:
    """Return each row's ``doc_id`` and ``class_id``, the minimum id in its connected component.

    Documents are connected if their :func:`jaccard_similarity` is at least ``threshold``, and no
    match is missed. Identical signature sets are deduplicated first. The rest are compared only
    within a block: they must be in the same or adjacent length buckets and share one of their rarest
    signatures. Each set is first compared with the block's pivot, which merges a large cluster of
    near duplicates in linear time; only sets still in different components are compared pairwise.

    Rows that share an id are treated as one document. Rows with a null id get a null ``class_id``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    doc_sets = docs.select(
        col(doc_id).alias("id"), extractor.signatures(text).alias("signatures")
    )
    doc_sets = materialize(
        doc_sets.withColumn("set", unhex(md5(signatures_to_hex("signatures"))))
    )
    distinct_sets = materialize(
        first_row_per_group(doc_sets.dropna(subset="id"), ["set"], ["id"])
    )
    postings = materialize(_pruned_postings(distinct_sets, threshold))

    pivots = postings.groupBy("cell").agg(F.min("set").alias("other"))
    pivot_edges = materialize(
        _verify_candidates(
            lookup_join(postings, pivots, "cell", "inner", "set"),
            distinct_sets,
            threshold,
        )
    )
    clustered = materialize(_with_class_id(postings, pivot_edges))
    block_components = clustered.select(
        "cell", col("class_id").alias("rival")
    ).distinct()
    left = lookup_join(clustered, block_components, "cell", "inner", "set").filter(
        "class_id < rival"
    )
    right = clustered.select(
        "cell", col("class_id").alias("rival"), col("set").alias("other")
    )
    pairwise_edges = _verify_candidates(
        left.join(right, ["cell", "rival"]), distinct_sets, threshold
    )

    members = lookup_join(
        doc_sets.drop("signatures"),
        distinct_sets.selectExpr("set", "id AS first"),
        "set",
    )
    duplicate_edges = members.dropna(subset="id").select("id", "first")
    components = _with_class_id(
        doc_sets.select("id"), pivot_edges.union(pairwise_edges).union(duplicate_edges)
    )
    return components.select(col("id").alias(doc_id), "class_id")


def _signature_hash(*parts: Column) -> Column:
    return shiftrightunsigned(xxhash64(*parts), 64 - SIGNATURE_BITS)


def _pruned_postings(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return each set's blocking keys (``cell``), each a hash of a signature and a length bucket.

    Uses prefix filtering: similar sets share at least a ``threshold`` fraction of their signatures,
    so the rarest shared one cannot be among a smaller fraction of a set's most frequent signatures.
    Those are pruned, as are signatures that occur in only one set.
    """
    size = F.size("signatures").alias("size")
    postings = signature_sets.select(
        "set", "id", size, explode("signatures").alias("signature")
    )
    shared_signatures = materialize(
        postings.groupBy("signature").count().filter(col("count") > 1)
    )
    frequency_window = Window.partitionBy("set").orderBy(desc("count"), "signature")
    bucket = length_bucket(col("size"), threshold)
    blocking_key = explode(
        array(xxhash64("signature", bucket), xxhash64("signature", bucket + 1))
    )
    return (
        lookup_join(postings, shared_signatures, "signature", "inner", "set")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= (threshold - _EPSILON) * col("size"))
        .select("set", "id", blocking_key.alias("cell"))
    )


def _verify_candidates(
    candidates: DataFrame, signature_sets: DataFrame, threshold: float
) -> DataFrame:
    """Return the id pairs of the (``set``, ``other``) candidates that meet the similarity threshold."""
    pairs = (
        candidates.filter(col("set") != col("other")).select("set", "other").distinct()
    )
    other_sets = signature_sets.selectExpr(
        "set AS other", "id AS other_id", "signatures AS other_signatures"
    )
    joined = lookup_join(
        lookup_join(materialize(pairs), signature_sets, "set", "inner", "other"),
        other_sets,
        "other",
    )
    is_similar = (
        jaccard_similarity(col("signatures"), col("other_signatures"), threshold) > 0
    )
    return joined.filter(is_similar).select("id", "other_id")


def _with_class_id(df: DataFrame, edges: DataFrame) -> DataFrame:
    roots = connected_components(edges, "id", "class_id")
    return lookup_join(df, roots, "id").withColumn(
        "class_id", coalesce("class_id", "id")
    )
