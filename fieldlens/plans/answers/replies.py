"""Render answers as natural-language replies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    isnull,
    lit,
    ltrim,
    posexplode_outer,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from fieldlens.functions.templates import fill
from fieldlens.operators.joins import lookup_join
from fieldlens.plans.answers.cohorts import REQUEST, find_cohorts
from fieldlens.plans.answers.conditions import excluded_values
from fieldlens.plans.answers.questions import cite_notes
from fieldlens.plans.answers.sentences import (
    build_metric_sentences,
    build_listings,
    note_sentences,
    phrase,
)
from fieldlens.plans.answers.translation import run_requests
from fieldlens.plans.answers.wording import parse_questions
from fieldlens.plans.commercial import TREND_DAYS, Commercial
from fieldlens.session import run_concurrently
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize, tidy

REFUSAL_MESSAGES = {
    "off_topic": "I can only answer questions about prescribing figures and field notes.",
    "no_prescriber": "Please open a prescriber first, so that I know whom you are asking about.",
    "unknown_prescriber": "That prescriber is not in the master data, so I have nothing to go on.",
    "unclear": "I could not apply all your wording, so I give no figure rather than a wrong one.",
    "unanswerable": "That figure cannot be had for those conditions.",
}
MAX_COHORT_NOTES = 3


@tidy
def compose_answer_text(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, top: int = 10
) -> DataFrame:
    """Write a plain-language reply to each question from metrics, notes or a cohort, or refuse it.

    Metrics come from the requests that ``translate_questions`` runs, and the reply states all their
    filters; a trend includes both windows and its direction. A question about who is trending down
    returns that cohort. Only redacted text is quoted, and lists are limited to ``top`` entries.

    ``status`` is ``answered``, ``partial`` or ``refused``, and ``refusal`` gives the reason for any
    unanswered part. ``requests`` and ``note_id`` allow a reply to be verified. Writes
    ``app.replies`` and ``app.reply_cohorts``, which holds every member and quote of each cohort.
    """
    data = Commercial(spark, source_dir)
    questions = parse_questions(data).withColumn("cohort_request", _cohort_request())
    needs_notes = col("wants_notes") & ~col("wants_cohort")
    metrics, notes, cohorts = run_concurrently(
        spark,
        lambda: materialize(_build_metric_replies(data, questions, top)),
        lambda: materialize(
            _build_note_replies(data, questions.filter(needs_notes & col("known")))
        ),
        lambda: materialize(
            _build_cohorts(data, questions.dropna(subset="cohort_request"))
        ),
    )
    joined = questions.join(metrics, "question_id", "left").join(
        notes, "question_id", "left"
    )
    joined = lookup_join(
        joined, _build_introductions(data), "hcp_id", "left", "question_id", questions
    )
    listings = materialize(_build_cohort_listings(cohorts, top))
    joined = lookup_join(
        joined, listings, "cohort_request", "left", "question_id", questions
    )

    needs_metrics = col("measures").isNotNull()
    tool = when(col("wants_cohort"), "cohort").when(needs_metrics & needs_notes, "both")
    tool = (
        tool.when(needs_metrics, "metrics").when(needs_notes, "notes").otherwise("none")
    )
    refusal = (
        when(tool == "none", "off_topic")
        .when(col("wants_cohort") & isnull("cohort_request"), "unclear")
        .when(col("obstacle").isNotNull(), col("obstacle"))
        .when(needs_notes & isnull("hcp_id"), "no_prescriber")
        .when(needs_notes & ~col("known"), "unknown_prescriber")
    )
    introduction = when(
        col("is_personal") | col("note").isNotNull(), col("introduction")
    )
    body = concat_ws(" ", introduction, "figures", _cohort_sentence(), "note")
    refusal_text = coalesce(
        *(
            when(col("refusal") == reason, text)
            for reason, text in REFUSAL_MESSAGES.items()
        )
    )
    status = when(isnull("refusal"), "answered").when(col("served") != "", "partial")
    replies = joined.withColumns({"refusal": refusal, "served": body}).select(
        "question_id",
        status.otherwise("refused").alias("status"),
        "refusal",
        tool.alias("tool"),
        ltrim(concat_ws(" ", "served", refusal_text)).alias("answer_text"),
        coalesce("requests", fill("[{cohort_request}]")).alias("requests"),
        "note_id",
    )
    outputs = {"app.replies": replies, "app.reply_cohorts": cohorts}
    return Lake(spark, output_dir).replace_all(outputs)["app.replies"]


def _build_metric_replies(
    data: Commercial, questions: DataFrame, limit: int
) -> DataFrame:
    """Return the reply text, ``requests`` and any ``obstacle`` for each metric question."""
    requests, results = run_requests(data, questions.dropna(subset="measures"), limit)
    request_list = phrase("[", sort_array(collect_list("request")), ",")
    outcomes = requests.groupBy("question_id").agg(
        concat(request_list, lit("]")).alias("requests"),
        F.min("obstacle").alias("obstacle"),
    )
    sentences = build_metric_sentences(requests.filter("answerable"), results, limit)
    return outcomes.join(sentences, "question_id", "left")


def _build_note_replies(data: Commercial, questions: DataFrame) -> DataFrame:
    citations = cite_notes(data, questions.withColumn("day", col("date_to")))
    with_citations = materialize(questions.join(citations, "question_id", "left"))
    quotes = materialize(data.quotes(with_citations).drop("hcp_id"))
    with_quotes = lookup_join(with_citations, quotes, "note_id", row_id="question_id")
    return with_quotes.select("question_id", "note_id", note_sentences().alias("note"))


def _cohort_request() -> Column:
    """Return the cohort request as JSON, or null if the question has unsupported conditions."""
    unsupported = concat("unread", "product", "country", "specialty", excluded_values())
    is_supported = col("wants_cohort") & (size(unsupported) == 0) & isnull("date_from")
    fields = (
        col(source).alias(target)
        for source, target in zip(("day", "tier", "region"), REQUEST)
    )
    return when(is_supported, to_json(struct(*fields)))


def _build_cohorts(data: Commercial, questions: DataFrame) -> DataFrame:
    """Return each distinct ``request``'s members, with one row per cited note (or one if none)."""
    requests = questions.select("cohort_request", "day", "tier", "region").distinct()
    members = find_cohorts(data, requests.toDF("request", *REQUEST), MAX_COHORT_NOTES)
    member_cols = ["request", "hcp_id", "prior_qty", "recent_qty"]
    citations = members.select(
        *member_cols, posexplode_outer("note_ids").alias("place", "note_id")
    )
    citations = materialize(citations)
    with_quotes = lookup_join(
        citations, data.quotes(citations).drop("hcp_id"), "note_id", row_id="hcp_id"
    )
    rank = (col("place") + 1).alias("note_rank")
    return with_quotes.select(*member_cols, rank, "note_id", "note_date", "quote")


def _build_cohort_listings(cohorts: DataFrame, limit: int) -> DataFrame:
    """List the cohort members with the largest volume declines, each with their latest note."""
    members = cohorts.filter(coalesce("note_rank", lit(1)) == 1)
    entry = concat_ws(
        "",
        fill("{hcp_id} fell from {prior_qty} to {recent_qty} units."),
        fill(' Note {note_id} of {note_date} says: "{quote}"'),
    )
    order_by = [col("recent_qty") - col("prior_qty"), "hcp_id"]
    return build_listings(members, entry, order_by, limit, "\n").withColumnRenamed(
        "request", "cohort_request"
    )


def _cohort_sentence() -> Column:
    subject = concat_ws(
        " ", lit("Prescribers"), phrase("of ", "tier"), phrase("in ", "region")
    )
    window_text = fill(
        f" with less volume in the {TREND_DAYS} days to {{day}} than in those before: "
    )
    count = coalesce(col("n_rows").cast("string"), lit("none"))
    sentence = concat_ws("\n", concat(subject, window_text, count, lit(".")), "listing")
    return when(col("cohort_request").isNotNull(), sentence)


def _build_introductions(data: Commercial) -> DataFrame:
    """Build an introductory sentence per prescriber, omitting parts whose value is null."""
    parts = [
        "{hcp_id} is a",
        " {tier}",
        " prescriber",
        " in {territory_id}",
        " ({region})",
        ".",
    ]
    with_territory = lookup_join(
        data.prescribers, data.territories, "territory_id", row_id="hcp_id"
    )
    return with_territory.select(
        "hcp_id", concat_ws("", *map(fill, parts)).alias("introduction")
    )
