"""Answer questions about the on-screen prescriber in batch.

Answers are point-in-time: they use only data dated on or before the day of the question.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    to_json,
    when,
)

from fieldlens.functions.text import TOKEN_PATTERN
from fieldlens.operators.joins import (
    broadcast_if_small,
    flag_key_exists,
    lookup_join,
    prefilter_by_keys,
)
from fieldlens.operators.overlap import find_best_overlap
from fieldlens.operators.phrases import matched_concepts, match_tags
from fieldlens.operators.semantic import Between, request_json
from fieldlens.operators.trends import running_totals_as_of
from fieldlens.plans.answers.routing import routed_questions
from fieldlens.plans.commercial import Commercial, copay
from fieldlens.plans.notes.reading import with_glossary_matches
from fieldlens.session import run_concurrently
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize, tidy


@tidy
def answer_questions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each question to a tool, compute the prescriber's metrics and cite the best note.

    Writes ``app.answers``, where each answer also has the metric ``request`` and the
    ``note_search`` that were run for it.
    """
    output_cols = ["question_id", "tool", "n_prescriptions", "volume", "note_id"]
    data = Commercial(spark, source_dir)
    answers = with_answers(
        data, routed_questions(data).withColumn("terms", match_tags())
    )
    with_provenance = answers.select(*output_cols, "hcp_id", "request", "note_search")
    return (
        Lake(spark, output_dir)["app.answers"]
        .replace(with_provenance)
        .select(output_cols)
    )


def with_answers(data: Commercial, routed: DataFrame) -> DataFrame:
    """Add metrics, the cited note and the queries run to questions with ``tool`` and ``terms``."""
    projected = routed.select(
        "question_id",
        "hcp_id",
        "tool",
        "terms",
        "matches",
        to_date("asked_at").alias("day"),
        sort_array(matched_concepts("product")).alias("products"),
    )
    questions = materialize(
        flag_key_exists(projected, data["hcp_master"], "hcp_id", "known", "question_id")
    )

    def uses_tool(tool: str) -> Column:
        return col("known") & col("tool").isin(tool, "both")

    filters = {
        "hcp_id": col("hcp_id"),
        "product": when(size("products") > 0, col("products")),
        "date": Between(high=col("day")),
    }
    request = request_json(["n_prescriptions", "volume", "copay_total"], filters)
    note_search = to_json(
        struct("hcp_id", col("terms").alias("concepts"), col("day").alias("up_to"))
    )
    totals, citations = run_concurrently(
        questions.sparkSession,
        lambda: materialize(
            _compute_question_totals(data, questions.filter(uses_tool("metrics")))
        ),
        lambda: cite_notes(data, questions.filter(uses_tool("notes"))),
    )
    return (
        questions.join(totals, "question_id", "left")
        .join(citations, "question_id", "left")
        .withColumn("request", when(uses_tool("metrics"), request))
        .withColumn("note_search", when(uses_tool("notes"), note_search))
    )


def _compute_question_totals(data: Commercial, questions: DataFrame) -> DataFrame:
    """Compute totals as of each question's day. ``scope`` is one product, or empty for all."""
    measures = {
        "n_prescriptions": lit(1),
        "volume": col("quantity"),
        "copay_total": copay(),
    }
    keys = ["hcp_id", "scope"]
    scope = concat_ws("", concat(lit("="), "product"))
    probes = questions.withColumn("product", explode_outer("products")).withColumn(
        "scope", scope
    )
    first_day, last_day = map(lit, questions.agg(F.min("day"), F.max("day")).first())
    # Pre-aggregate facts before joining, collapsing history before the first question into one day.
    facts = data.dispensed.filter(col("prescription_date") <= last_day)
    daily = (
        data.with_canonical_product(prefilter_by_keys(facts, questions, "hcp_id"))
        .groupBy(
            "hcp_id", "product", greatest("prescription_date", first_day).alias("day")
        )
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
    )
    scopes_by_hcp = probes.groupBy("hcp_id").agg(collect_set("scope").alias("scopes"))
    matching_scope = explode(array_intersect("scopes", array(scope, lit(""))))
    events = daily.join(broadcast_if_small(scopes_by_hcp), "hcp_id").withColumn(
        "scope", matching_scope
    )
    totals = running_totals_as_of(
        probes, events, keys, "day", {name: col(name) for name in measures}
    )
    joined = lookup_join(probes, totals, [*keys, "day"], "inner", "question_id")
    return joined.groupBy("question_id").agg(
        *(F.sum(name).alias(name) for name in measures)
    )


def cite_notes(data: Commercial, questions: DataFrame) -> DataFrame:
    """Find each question's latest prescriber note, as of ``day``, that matches most ``terms``."""
    group = col("hcp_id").alias("group")
    searchable = data.notes.filter(
        col("hcp_id").isNotNull() & col("note_text").rlike(TOKEN_PATTERN)
    )
    notes = with_glossary_matches(
        data, prefilter_by_keys(searchable, questions, "hcp_id")
    )
    candidates = notes.select(
        group,
        match_tags().alias("terms"),
        col("note_date").alias("day"),
        struct("note_id").alias("candidate"),
    )
    probes = questions.select("question_id", group, "terms", "day")
    best_matches = find_best_overlap(probes, candidates, "question_id")
    return best_matches.select("question_id", "candidate.note_id", "overlap")
