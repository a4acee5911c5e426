"""Evaluate each search method against graded relevance judgments."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    log2,
    sort_array,
    struct,
    try_divide,
    when,
)

from fieldlens.functions.measures import total
from fieldlens.operators.joins import prefilter_by_keys, union_by_name, union_with_label
from fieldlens.operators.ranking import top_k
from fieldlens.plans.search.keywords import hybrid_search, keyword_search
from fieldlens.plans.search.meaning import semantic_search, vector_search
from fieldlens.session import run_concurrently
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize, tidy
from fieldlens.sources.tables import SourceReader

MAX_RELEVANCE_GRADE = 3
_IDEAL_METHOD = "ideal"


@tidy
def search_relevance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    k: int = 10,
    index_dir: str | None = None,
) -> DataFrame:
    """Score the keyword, vector, hybrid and semantic rankings of each search by recall and nDCG.

    Each note takes its highest valid grade, and an unjudged note counts as 0. Both metrics are
    null for a search with no relevant notes. Writes per-search scores to ``app.search_relevance``
    and per-method means, excluding those nulls, to ``app.search_methods``.
    """
    sources = SourceReader(spark, source_dir)
    methods = {
        "keyword": partial(keyword_search, index_dir=index_dir),
        "vector": vector_search,
        "hybrid": partial(hybrid_search, index_dir=index_dir),
        "semantic": partial(semantic_search, output_dir=output_dir),
    }

    def run_search(search_fn: Callable) -> DataFrame:
        results = search_fn(spark, source_dir, k=k)
        return materialize(results.select("search_id", "hit_rank", "note_id"))

    rankings = run_concurrently(
        spark, *(partial(run_search, search_fn) for search_fn in methods.values())
    )
    hits = union_with_label("method", dict(zip(methods, rankings)))
    valid_judgments = sources["search_judgments"].filter(
        col("grade").between(1, MAX_RELEVANCE_GRADE)
    )
    relevant_notes = materialize(
        valid_judgments.groupBy("search_id", "note_id").agg(
            F.max("grade").alias("grade")
        )
    )
    ideal_ranking = top_k(
        relevant_notes, ["search_id"], [desc("grade"), "note_id"], k, "hit_rank"
    )
    metric_inputs = [
        hits.join(
            prefilter_by_keys(relevant_notes, hits, "note_id"),
            ["search_id", "note_id"],
            "left",
        ),
        ideal_ranking.withColumn("method", lit(_IDEAL_METHOD)),
        relevant_notes.groupBy("search_id").count(),
    ]
    scores = (
        sources["saved_searches"]
        .select("search_id")
        .join(union_by_name(metric_inputs), "search_id", "left")
        .groupBy("search_id")
        .agg(
            total("count").alias("n_relevant"),
            *(c for name in methods for c in _relevance_metrics(name)),
        )
    )
    lake = Lake(spark, output_dir)
    stored_scores = lake["app.search_relevance"].replace(scores)
    mean_scores = {
        name: stored_scores.agg(
            *(avg(f"{name}_{metric}").alias(metric) for metric in ("recall", "ndcg"))
        )
        for name in methods
    }
    lake["app.search_methods"].replace(union_with_label("method", mean_scores))
    return stored_scores


def _relevance_metrics(method: str) -> list[Column]:
    """Return per-search aggregate expressions for one method's ranked note IDs, recall and nDCG."""

    def dcg(method_name: str) -> Column:
        return total(
            when(col("method") == method_name, col("grade") / log2(col("hit_rank") + 1))
        )

    is_method = col("method") == method
    ranked_ids = sort_array(
        collect_list(when(is_method, struct("hit_rank", "note_id")))
    )["note_id"]
    n_relevant_hits = count_if(is_method & (col("grade") > 0))
    return [
        array_join(ranked_ids, ",").alias(f"{method}_ids"),
        try_divide(n_relevant_hits, total("count")).alias(f"{method}_recall"),
        try_divide(dcg(method), dcg(_IDEAL_METHOD)).alias(f"{method}_ndcg"),
    ]
