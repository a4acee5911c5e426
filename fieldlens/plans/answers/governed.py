"""Answer questions with row-level access control for the requesting user."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldlens.operators.joins import lookup_join, union_by_name
from fieldlens.operators.phrases import match_tags
from fieldlens.plans.answers.questions import with_answers
from fieldlens.plans.answers.routing import routed_questions
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.governance.access import coverage
from fieldlens.sources.lake import Lake
from fieldlens.sources.scratch import materialize, tidy


@tidy
def governed_answers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each question whose user has access to its prescriber, and deny the rest.

    Access is checked first, so nothing is computed for a denied question. Writes
    ``app.governed_answers``, with the request and search behind each metric and redacted quote, and
    ``app.answer_audit``, which logs the user, prescriber and access decision but no text.
    """
    data = Commercial(spark, source_dir)
    hcp_territories = data.profiles.select("hcp_id", "territory_id")
    questions = lookup_join(
        data["rep_questions"], hcp_territories, "hcp_id", row_id="question_id"
    )
    grants = materialize(coverage(data))
    with_grants = lookup_join(
        questions, grants, ["user_id", "territory_id"], row_id="question_id"
    )
    decisions = materialize(
        with_grants.withColumn("allowed", col("is_clear").isNotNull())
    )

    allowed_data = Commercial(
        spark, source_dir, {"rep_questions": decisions.filter("allowed")}
    )
    routed = routed_questions(allowed_data).withColumn("terms", match_tags())
    answers = materialize(with_answers(allowed_data, routed).drop("matches"))
    quotes = materialize(data.quotes(answers).select("note_id", "quote"))
    answered = lookup_join(answers, quotes, "note_id", row_id="question_id")
    denied = decisions.filter(~col("allowed")).select("question_id", "allowed")
    results = union_by_name([answered.withColumn("allowed", lit(True)), denied])
    output_cols = ["question_id", "allowed", "tool", "volume", "note_id", "quote"]
    audit_cols = ["question_id", "user_id", "hcp_id", "asked_at", "allowed"]
    outputs = {
        "app.governed_answers": results.select(*output_cols, "request", "note_search"),
        "app.answer_audit": decisions.select(audit_cols),
    }
    return (
        Lake(spark, output_dir)
        .replace_all(outputs)["app.governed_answers"]
        .select(output_cols)
    )
