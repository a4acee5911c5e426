"""Render reply sentences from templates, using only a request and its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    desc,
    format_string,
    from_json,
    get_json_object,
    isnotnull,
    lit,
    map_values,
    nullif,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from fieldlens.functions.arrays import nested_literal
from fieldlens.functions.measures import trend_direction, or_zero
from fieldlens.functions.templates import fill
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.phrases import has_match
from fieldlens.operators.ranking import top_k
from fieldlens.plans.answers.conditions import (
    GROUP_KINDS,
    excluded_values,
    has_group_condition,
)
from fieldlens.plans.answers.translation import SCREEN_FILTERS, TIME_DIMENSIONS

MEASURE_LABELS = {
    "volume": "Volume",
    "n_prescriptions": "The number of prescriptions",
    "copay_total": "Patients' copay",
    "penetration": "Market penetration",
    "active_reps": "The number of active reps",
    "addressable_patients": "The number of addressable patients",
}
NOTE_TEMPLATES = {
    "relevant": 'Note {note_id} of {note_date} says: "{quote}"',
    "latest": 'The latest note, {note_id} of {note_date}, says: "{quote}"',
    "unrelated": (
        'No note on them touches on this. The latest, {note_id} of {note_date}, says: "{quote}"'
    ),
    "absent": "Nobody had written a note on them by {date_to}.",
    "wider": "I searched all notes on {hcp_id} up to {date_to}, whatever else you specified.",
}


def build_metric_sentences(
    requests: DataFrame, results: DataFrame, limit: int
) -> DataFrame:
    """Return one row per ``question_id``, with its results rendered as text in ``figures``.

    Breakdowns are truncated to the ``limit`` largest or latest rows. ``is_personal`` indicates
    whether the metrics are for the on-screen prescriber.
    """
    cell = from_json("cell", "map<string,string>")
    time_key = coalesce(*(try_element_at(cell, lit(name)) for name in TIME_DIMENSIONS))
    label = nullif(array_join(map_values(cell), " / "), lit(""))
    entry = concat(
        coalesce(label, lit("unclassified")),
        lit(" "),
        _format_measure_value(col("value")),
    )
    listings = build_listings(
        results, entry, [time_key.desc(), desc("value"), "cell"], limit, "; "
    )
    totals = results.groupBy("request").agg(F.sum("value").alias("value"))
    joined = lookup_join(
        requests, listings.join(totals, "request"), "request", row_id="question_id"
    )

    is_total = size("dimensions") == 0
    result_text = coalesce(
        when(is_total, _format_measure_value(col("value"))), "listing", lit("none")
    )
    date_text = coalesce(fill("from {date_from} to {date_to}"), fill("up to {date_to}"))
    date_text = when(
        get_json_object("request", "$.filters.date").isNotNull(), date_text
    )
    total = when(is_total, or_zero("value"))
    window_result = struct(
        result_text.alias("found"), date_text.alias("dates"), total.alias("total")
    )
    is_prior = col("period").eqNullSafe("prior")
    is_personal = (size(concat(*SCREEN_FILTERS)) > 0).alias("is_personal")
    by_measure = joined.groupBy(
        "question_id", _describe_request().alias("subject"), is_personal
    ).agg(
        F.max(when(is_prior, window_result)).alias("prior"),
        F.max(when(~is_prior, window_result)).alias("now"),
    )
    trend = when(
        isnotnull("prior.total"), trend_direction(col("now.total"), col("prior.total"))
    )
    comparison_template = "{prior.found} {prior.dates}, then {now.found} {now.dates}."
    sentence = coalesce(
        fill("{subject} is {trend}: " + comparison_template),
        fill("{subject}: " + comparison_template),
        fill("{subject} {now.dates}: {now.found}."),
        fill("{subject} this quarter: {now.found}."),
    )
    combined_text = array_join(sort_array(collect_list(sentence), asc=False), " ")
    return (
        by_measure.withColumn("trend", trend)
        .groupBy("question_id")
        .agg(combined_text.alias("figures"), F.max("is_personal").alias("is_personal"))
    )


def note_sentences() -> Column:
    """Render the note citation for a question row that has ``overlap`` and ``quote`` columns."""
    has_topic = has_match("product", "theme", "competitor")
    note = (
        when(col("overlap") > 0, fill(NOTE_TEMPLATES["relevant"]))
        .when((col("overlap") == 0) & has_topic, fill(NOTE_TEMPLATES["unrelated"]))
        .when(col("overlap") == 0, fill(NOTE_TEMPLATES["latest"]))
        .otherwise(fill(NOTE_TEMPLATES["absent"]))
    )
    has_ignored_filters = (
        col("date_from").isNotNull()
        | has_group_condition()
        | (size(excluded_values()) > 0)
    )
    return concat_ws(
        " ", when(has_ignored_filters, fill(NOTE_TEMPLATES["wider"])), note
    )


def build_listings(
    df: DataFrame, entry: Column, order_by: list, limit: int, separator: str
) -> DataFrame:
    """Return each ``request`` with ``n_rows`` and a ``listing`` of its first ``limit`` entries."""
    top_rows = top_k(df, ["request"], order_by, limit, "place").groupBy("request")
    entries = sort_array(collect_list(struct("place", entry.alias("entry"))))["entry"]
    counts = df.groupBy("request").agg(count("*").alias("n_rows"))
    overflow_text = when(
        col("n_rows") > limit, format_string("and %d more", col("n_rows") - limit)
    )
    listings = top_rows.agg(entries.alias("entries")).join(counts, "request")
    return listings.withColumn(
        "listing", concat_ws(separator, "entries", overflow_text)
    ).drop("entries")


def phrase(prefix: str, values: Column | str, separator: str = ", ") -> Column:
    """Return ``prefix`` followed by the joined ``values``, or null if there are none."""
    return when(size(values) > 0, concat(lit(prefix), array_join(values, separator)))


def _describe_request() -> Column:
    """Describe a request's measure, filters and dimensions so that the user can verify them."""
    label = try_element_at(
        nested_literal(MEASURE_LABELS, "map<string,string>"), col("measure")
    )
    return concat_ws(
        " ",
        coalesce(label, "measure"),
        phrase("of ", "product", " and "),
        phrase("for ", concat(*SCREEN_FILTERS, *GROUP_KINDS)),
        phrase("excluding ", excluded_values()),
        phrase("by ", "dimensions", " and "),
    )


def _format_measure_value(value: Column) -> Column:
    measure = col("measure")
    integer_text = or_zero(value).cast("bigint").cast("string")
    percent = concat((value * 100).cast("decimal(4,1)"), lit("%"))
    needs_decimals = (measure == "copay_total") | (value % 1 != 0)
    return (
        when(measure == "penetration", coalesce(percent, lit("not reliably known")))
        .when(measure == "volume", concat(integer_text, lit(" units")))
        .when(needs_decimals, format_string("%.2f", or_zero(value)))
        .otherwise(integer_text)
    )
