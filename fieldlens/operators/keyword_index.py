"""A DataFrame-based inverted index with BM25 search (Robertson and Zaragoza, 2009)."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    size,
    struct,
    try_divide,
    when,
)

from fieldlens.functions.measures import or_zero, total
from fieldlens.functions.text import term_counts, token_set
from fieldlens.operators.joins import lookup_join, union_by_name
from fieldlens.operators.ranking import top_k_hits
from fieldlens.operators.sizing import (
    with_reliable_size,
    collect_if_small,
    get_shuffle_partitions,
    estimate_partitions,
)
from fieldlens.sources.scratch import materialize

# BM25 parameters: term frequency saturation and document length normalization.
K1 = 1.2
B = 0.75
# Reciprocal rank fusion constant, which dampens the weight of top ranks (Cormack et al., 2009).
RRF_OFFSET = 60

_MAX_PUSHDOWN_TERMS = 1_000


@dataclass(frozen=True)
class KeywordIndex:
    """The tables of an inverted index over documents keyed by the ``doc_id`` column.

    ``documents``: each document's ``doc_len`` and filterable attributes.
    ``postings``: the same columns plus ``term`` and ``tf``, per document and distinct term.
    ``terms``: ``df``, ``total_tf`` and ``last_day`` per ``term``.
    ``corpus``: one row with ``n_documents``, ``n_tokens`` and ``avg_len``.
    """

    doc_id: str
    documents: DataFrame
    postings: DataFrame
    terms: DataFrame
    corpus: DataFrame
    vocabulary: Sequence[str] | None = None

    @classmethod
    def of(
        cls,
        tokenized: DataFrame,
        doc_id: str,
        day_col: str,
        vocabulary: Sequence[str] | None = None,
        for_write: bool = False,
    ) -> KeywordIndex:
        """Index documents by their array column ``terms``. Only the term table needs a shuffle.

        With a ``vocabulary``, other terms count towards document length but are not searchable.
        With ``for_write``, the documents are also repartitioned before their terms are exploded,
        so that each partition of the postings can be sorted in memory.
        """
        indexed_terms = F.filter("terms", lambda term: _in_vocabulary(term, vocabulary))
        columns = {"doc_len": size("terms"), "terms": term_counts(indexed_terms)}
        doc_terms = materialize(tokenized.withColumns(columns)).filter(
            col("doc_len") > 0
        )
        documents = doc_terms.drop("terms")
        postings = doc_terms.select(*documents.columns, inline("terms"))
        terms = postings.groupBy("term").agg(
            count("*").alias("df"),
            F.sum("tf").alias("total_tf"),
            F.max(day_col).alias("last_day"),
        )
        if for_write:
            n_partitions = estimate_partitions(
                doc_terms.sparkSession, doc_terms.agg(total("doc_len")).first()[0]
            )
            repartitioned = doc_terms.repartition(n_partitions, doc_id)
            postings = repartitioned.select(*documents.columns, inline("terms"))
        sizes = doc_terms.select(
            lit(1).alias("n_documents"), col("doc_len").alias("n_tokens")
        )
        return cls(doc_id, documents, postings, terms, add_up_corpus(sizes), vocabulary)

    def search(
        self,
        queries: DataFrame,
        query_id: str,
        text: str,
        k: int,
        filters: Sequence[str] = (),
        predicate: Column | None = None,
        describe: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the top ``k`` documents for each query, with ``hit_rank`` and ``score``.

        ``filters`` names attributes shared by queries and documents; a document must match the
        query's non-null values. ``predicate`` is an extra condition on the query's other columns
        and the document attributes, which ``describe`` can enrich. All filtering happens before
        the top ``k`` are selected and does not affect scores.
        """
        scope = struct(*filters) if filters else lit(0)
        query_terms = queries.withColumns(
            {"_scope": scope, "term": explode(token_set(text))}
        )
        query_terms = query_terms.drop(text, *filters)
        # Push a short term list down to the scans, which skip data using the sorted term column.
        term_filter = _in_vocabulary(
            col("term"), self.vocabulary or collect_query_terms(queries, text)
        )

        n_documents = self.corpus.select("n_documents").scalar()
        doc_freq, term_freq = col("df"), col("tf")
        weights = lookup_join(
            query_terms, self.terms.filter(term_filter), "term", "inner", query_id
        ).select(
            *query_terms.columns,
            log(1 + (n_documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("_idf"),
            self.corpus.select("avg_len").scalar().alias("_avg_len"),
        )

        weights = with_reliable_size(weights)
        postings = self.postings.filter(term_filter)
        join_keys = ["term"]
        if filters:
            # Drop postings that match no query's filters map-side.
            scoped = postings.withColumn(
                "_scope", explode(_filter_scopes(queries, filters))
            )
            join_keys = ["term", "_scope"]
            query_keys = weights.select(join_keys).distinct()
            postings = lookup_join(
                scoped, query_keys, join_keys, "left_semi", self.doc_id
            )
        if describe:
            postings = describe(postings)

        # Partition postings by document before joining the queries. The far more numerous
        # query-document pairs can then be summed and pruned to the top k without another shuffle.
        postings = postings.repartition(
            get_shuffle_partitions(queries.sparkSession), self.doc_id
        )
        pairs = lookup_join(postings, weights, join_keys, "inner", self.doc_id)
        if predicate is not None:
            pairs = pairs.filter(predicate)
        length_norm = K1 * (1 - B + B * col("doc_len") / col("_avg_len"))
        score = F.sum(
            col("_idf") * term_freq * (K1 + 1) / (term_freq + length_norm)
        ).alias("score")
        scored = pairs.groupBy(query_id, self.doc_id).agg(score)
        return top_k_hits(scored, query_id, self.doc_id, "score", k)


def collect_query_terms(queries: DataFrame, text: str) -> list[str] | None:
    """Return the distinct terms of all queries, or None if there are too many to push down."""
    term_rows = collect_if_small(
        queries.select(explode(token_set(text))).distinct(), _MAX_PUSHDOWN_TERMS
    )
    return None if term_rows is None else [term for (term,) in term_rows]


def add_up_terms(terms: DataFrame) -> DataFrame:
    """Merge the unioned term statistics of disjoint document sets."""
    return terms.groupBy("term").agg(
        F.sum("df").alias("df"),
        F.sum("total_tf").alias("total_tf"),
        F.max("last_day").alias("last_day"),
    )


def add_up_corpus(sizes: DataFrame) -> DataFrame:
    """Merge the unioned corpus statistics of disjoint document sets."""
    sums = sizes.agg(
        total("n_documents").alias("n_documents"), total("n_tokens").alias("n_tokens")
    )
    return sums.withColumn("avg_len", try_divide("n_tokens", "n_documents"))


def fuse_rankings(
    rankings: Mapping[str, DataFrame], query_id: str, item_id: str, k: int
) -> DataFrame:
    """Return each query's top ``k`` items by RRF ``fused_score``, with their rank in each input."""
    all_hits = union_by_name(
        hits.select(query_id, item_id, col("hit_rank").alias(name))
        for name, hits in rankings.items()
    )
    ranks = all_hits.groupBy(query_id, item_id).agg(
        *(F.min(name).alias(name) for name in rankings)
    )
    score = sum(or_zero(1 / (RRF_OFFSET + col(name))) for name in rankings)
    return top_k_hits(
        ranks.withColumn("fused_score", score), query_id, item_id, "fused_score", k
    )


def _filter_scopes(queries: DataFrame, filters: Sequence[str]) -> Column:
    """Build the filter values a document matches, for each combination of ``filters`` in use."""
    combinations = queries.select([isnotnull(name) for name in filters]).distinct()
    used_combinations = combinations.take(2 ** len(filters)) or [[False] * len(filters)]

    def build_scope(is_set: Sequence[bool]) -> Column:
        return struct(
            *(
                when(lit(enabled), col(f)).alias(f)
                for f, enabled in zip(filters, is_set)
            )
        )

    return array_distinct(array(*map(build_scope, used_combinations)))


def _in_vocabulary(term: Column, vocabulary: Sequence[str] | None) -> Column:
    return lit(True) if vocabulary is None else term.isin(list(vocabulary))
