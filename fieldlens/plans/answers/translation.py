"""Translate natural-language questions into metric requests and run them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat,
    date_sub,
    datediff,
    explode,
    explode_outer,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from fieldlens.functions.arrays import nested_literal
from fieldlens.operators.bulk_requests import BulkRequests
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.phrases import matched_concepts, has_match
from fieldlens.operators.semantic import SemanticModel
from fieldlens.plans.answers.conditions import (
    CONDITION_KINDS,
    own_value_filter,
    has_group_condition,
)
from fieldlens.plans.answers.wording import parse_questions
from fieldlens.plans.commercial import TREND_DAYS, Commercial
from fieldlens.plans.metrics.model import build_commercial_model, build_model_tables
from fieldlens.sources.scratch import materialize, self_contained

# Maps glossary concepts to semantic model names, where the two differ.
CONCEPT_TO_MODEL_NAME = {
    "prescriptions": "n_prescriptions",
    "copay": "copay_total",
    "reps": "active_reps",
    "territory": "territory_id",
}

# Filters whose values come from the prescriber on screen.
SCREEN_FILTERS = ("hcp_id", "territory_id")
TIME_DIMENSIONS = ("month", "quarter")


@self_contained
def translate_questions(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Translate each question into metric requests, run them, and return the results.

    A request carries the question's products, tiers, specialties, countries, regions, exclusions
    and period, and never extends past the question date. There is one request per measure; a trend
    has two, with ``period`` set to ``prior`` and ``recent``. The output has one row per result row:
    ``cell`` holds the dimension values as JSON, ``value`` the metric value and ``chart`` the
    suggested chart type. ``request`` can be rerun with ``metric_query``. Prescriber rankings are
    limited to ``top`` rows.

    Only rows with ``status`` ``answered`` have a value. The other statuses are ``no_data``,
    ``unclear`` (the text in ``unread`` could not be applied), ``unanswerable`` (such as reps by
    product), ``no_prescriber``, ``unknown_prescriber``, ``for_notes`` and ``for_cohort`` (the
    question needs another tool), and ``not_understood``.
    """
    data = Commercial(spark, source_dir)
    requests, results = run_requests(data, parse_questions(data), top)
    result_status = when(isnull("cell"), "no_data").otherwise("answered")
    # Requests are long strings with a common prefix, so sorting by their hash first is much faster.
    join_keys = {"request_hash": xxhash64("request"), "request": col("request")}
    keyed_requests = requests.withColumns({**join_keys, "chart": _chart_type()})
    results = results.drop("measure").withColumns(join_keys)
    return lookup_join(
        keyed_requests, results, list(join_keys), row_id="question_id"
    ).select(
        "question_id",
        coalesce("obstacle", result_status).alias("status"),
        "request",
        when(col("cell").isNotNull(), col("chart")).alias("chart"),
        "measure",
        "cell",
        "value",
        "period",
        when(col("obstacle") == "unclear", array_join("unread", " ")).alias("unread"),
    )


def run_requests(
    data: Commercial, questions: DataFrame, top: int
) -> tuple[DataFrame, DataFrame]:
    """Build and run the metric requests for parsed questions, returning ``(requests, results)``.

    Requests with a non-null ``obstacle`` are skipped.
    """
    model = build_commercial_model()
    bulk = BulkRequests(
        model, (*CONDITION_KINDS, *SCREEN_FILTERS), ranked="hcp_id", top=top
    )
    skip_reason = (
        when(col("wants_cohort"), "for_cohort")
        .when(isnull("measure") & col("wants_notes"), "for_notes")
        .when(isnull("measure"), "not_understood")
        .when(size("unread") > 0, "unclear")
        .when(col("missing").isNotNull(), col("missing"))
        .when(~col("answerable"), "unanswerable")
    )
    is_runnable = isnull("obstacle")
    requests = materialize(
        bulk.describe(_build_requests(questions, model))
        .withColumn("obstacle", skip_reason)
        .withColumns(
            {"answerable": is_runnable, "request": when(is_runnable, col("request"))}
        )
    )
    return requests, bulk.answer(build_model_tables(data), requests)


def _build_requests(questions: DataFrame, model: SemanticModel) -> DataFrame:
    """Build one row per question, ``measure`` and ``period``, with its dimensions and filters."""
    # A filter with multiple values implies a comparison, so it also becomes a dimension.
    comparison_dims = array_compact(
        array(*(when(size(kind) > 1, kind) for kind in CONDITION_KINDS))
    )
    requests = (
        questions.withColumn(
            "dimensions",
            concat(_to_model_names(matched_concepts("dimension")), comparison_dims),
        )
        .withColumn("measure", explode_outer(_to_model_names(col("measures"))))
        .withColumn("window", explode(_windows()))
        .drop("date_from", "date_to")
        .select("*", "window.*")
    )
    # Questions that filter or group by a wider population ignore the prescriber on screen.
    group_dims = array_except("dimensions", lit(["product", *TIME_DIMENSIONS]))
    no_group = (size(group_dims) == 0) & ~has_group_condition()
    hcp_scoped = no_group & col("hcp_id").isNotNull()
    # Measures that are not available at prescriber grain fall back to the prescriber's territory.
    has_hcp_grain = col("measure").isin(
        [m for m in model.measures if "hcp_id" in model.dimensions_of(m)]
    )
    missing_reason = (
        when(no_group & isnull("hcp_id") & has_match("screen"), "no_prescriber")
        .when(hcp_scoped & ~col("known"), "unknown_prescriber")
        .when(hcp_scoped & ~has_hcp_grain & isnull("territory_id"), "unanswerable")
    )
    screen_filters = own_value_filter(
        "hcp_id", hcp_scoped & has_hcp_grain
    ) | own_value_filter("territory_id", hcp_scoped & ~has_hcp_grain)
    return requests.withColumns({"missing": missing_reason, **screen_filters}).drop(
        "matches", "terms", "window"
    )


def _windows() -> Column:
    """Return a question's date windows: its period and, for a trend, an equal-length prior one."""

    def make_window(name: str | None, start: Column, end: Column) -> Column:
        period = lit(name).cast("string").alias("period")
        return struct(period, start.alias("date_from"), end.alias("date_to"))

    end = col("date_to")
    start = coalesce("date_from", date_sub(end, TREND_DAYS - 1))
    prior = make_window(
        "prior", date_sub(start, datediff(end, start) + 1), date_sub(start, 1)
    )
    is_trend = has_match("trend") & col("measure").isNotNull() & ~_is_time_series()
    full_period = array(make_window(None, col("date_from"), end))
    return when(is_trend, array(prior, make_window("recent", start, end))).otherwise(
        full_period
    )


def _to_model_names(concepts: Column) -> Column:
    name_map = nested_literal(CONCEPT_TO_MODEL_NAME, "map<string,string>")
    return array_distinct(
        transform(concepts, lambda c: coalesce(try_element_at(name_map, c), c))
    )


def _is_time_series() -> Column:
    return arrays_overlap("dimensions", lit(list(TIME_DIMENSIONS)))


def _chart_type() -> Column:
    n_dimensions = size("dimensions")
    return (
        when(n_dimensions == 0, "number")
        .when(n_dimensions > 2, "table")
        .when(_is_time_series(), "line")
        .otherwise("bar")
    )
