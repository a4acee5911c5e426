"""Answer volume questions using exactly the filters stated in the question text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_union,
    coalesce,
    col,
    lit,
    size,
    to_date,
)

from fieldlens.functions.text import tokens
from fieldlens.operators.bulk_requests import BulkRequests
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.phrases import Glossary, matched_concepts
from fieldlens.plans.answers import conditions, periods
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.metrics.model import build_commercial_model, build_model_tables
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize, tidy

NEGATION_KEYWORD = "excluding"
# Keywords that suggest a period or a negation, in addition to month, quarter and season names.
TIME_WORDS = """
    last past previous next since until till during ago between recent recently lately today
    yesterday day days week weeks month months quarter quarters year years ytd
""".split()
NEGATION_WORDS = "exclude excluded except without outside not non apart other".split()


@tidy
def answer_scoped_questions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum volume for each volume question, filtered by its period, groups, products and exclusions.

    Values of the same kind are ORed, and everything after "excluding" is an exclusion. The
    on-screen prescriber is also a filter, unless a tier, region, country or specialty is named. The
    first match of "last month", "last quarter", "last year", "last N days", "in 20YY" or
    "since spring" sets the period, which is capped at the day of the question.

    Writes ``app.scoped_answers``, including a ``request`` that ``metric_query`` can rerun and
    ``unapplied``, which lists any time or negation terms that the total does not reflect.
    """
    data = Commercial(spark, source_dir)
    glossary = Glossary(
        data["glossary"].unionByName(conditions.build_group_phrases(data))
    )
    tokenized = data.questions.select(
        "question_id",
        "hcp_id",
        to_date("asked_at").alias("day"),
        tokens("question_text").alias("words"),
    )
    matched = materialize(glossary.with_matches(tokenized, "question_id", col("words")))
    volume_questions = matched.filter(
        array_contains(matched_concepts("measure"), "volume")
    )
    scoped = conditions.with_conditions(
        volume_questions, array(array_position("words", NEGATION_KEYWORD))
    )
    filter_by_hcp = col("hcp_id").isNotNull() & ~conditions.has_group_condition()
    metric_cols = {
        "measure": lit("volume"),
        "dimensions": array().cast("array<string>"),
    }
    requests = periods.with_period(scoped, periods.BASIC_PERIODS).withColumns(
        {
            **metric_cols,
            **conditions.own_value_filter("hcp_id", filter_by_hcp),
            "unapplied": _unapplied_wording(),
        }
    )

    bulk = BulkRequests(
        build_commercial_model(),
        (*conditions.CONDITION_KINDS, "hcp_id"),
        ranked="hcp_id",
    )
    serialized = materialize(bulk.describe(requests.drop("words", "matches")))
    totals = bulk.answer(build_model_tables(data), serialized).select(
        "request", "value"
    )
    volume = coalesce(col("value").cast("bigint"), lit(0)).alias("volume")
    answers = lookup_join(serialized, totals, "request", row_id="question_id").select(
        "question_id", "date_from", "date_to", volume, "request", "unapplied"
    )
    stored = Lake(spark, output_dir)["app.scoped_answers"].replace(answers)
    return stored.drop("request", "unapplied")


def _unapplied_wording() -> Column:
    has_no_exclusions = size(conditions.excluded_values()) == 0

    def is_time_or_negation(word: Column) -> Column:
        is_keyword = word.isin(*TIME_WORDS, *periods.START_MONTHS, *NEGATION_WORDS)
        return (
            is_keyword
            | word.rlike("^[0-9]{4}$")
            | ((word == NEGATION_KEYWORD) & has_no_exclusions)
        )

    unapplied_words = array_except(
        F.filter("words", is_time_or_negation), periods.applied_period_words()
    )
    return array_union(unapplied_words, periods.unapplied_period_phrases())
