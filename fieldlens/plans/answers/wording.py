"""Parse natural-language questions, allowing for informal phrasing and one typo per word.

A result is only correct if it reflects the whole question. Every token must therefore be parsed
as part of a condition or as a stop word; any remaining tokens are reported in ``unread``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_remove,
    col,
    concat,
    exists,
    flatten,
    get,
    inline,
    lit,
    md5,
    sequence,
    size,
    to_date,
    transform,
    unhex,
    when,
)

from fieldlens.functions.arrays import bind_once, nested_literal
from fieldlens.functions.text import tokens
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.phrases import (
    Glossary,
    matched_concepts,
    has_match,
    match_tags,
)
from fieldlens.operators.sizing import estimate_partitions
from fieldlens.plans.answers import conditions, periods
from fieldlens.plans.answers.routing import NOTE_CUES
from fieldlens.plans.commercial import Commercial
from fieldlens.sources.literals import single_row_df
from fieldlens.sources.scratch import materialize

# Filler words and phrases that never affect the metric request.
STOP_WORDS = (
    *"""
    a about account accounts across all also among an and any anyone anything are at been but by can
    check compare could current currently did do doctors does far figure figures for get give had
    has have hear heard how i in is it know let like many me much my now number numbers of on or our
    overall please prescribe prescribed prescriber prescribers prescribes prescribing region reps s
    say see show so sold tell thanks the there this to too total totals us versus vs want was we
    were what would write writes written wrote you
    """.split(),
    *("before my call", "quick one", "my manager", "to date"),
)

# Phrases that imply a concept without naming it, keyed by (kind, concept).
IMPLIED_CONCEPT_PHRASES = {
    ("amount", "volume"): ("how much", "selling", "sales"),
    ("measure", "addressable_patients"): (
        "addressable",
        "addressable patients",
        "market size",
    ),
    ("dimension", "month"): ("trend", "moved", "over time", "per month"),
    ("dimension", "quarter"): ("quarterly", "by quarter", "per quarter"),
    ("dimension", "product"): (
        "by brand",
        "per product",
        "which product",
        "which brand",
    ),
    ("dimension", "region"): ("by region", "per region", "which region"),
    ("dimension", "hcp_id"): (
        "rank",
        "top prescribers",
        "biggest prescribers",
        "by prescriber",
    ),
    ("cue", "notes"): (
        "on their mind",
        "recap",
        "colleagues",
        "concern",
        "concerns",
        "complaints",
    ),
    ("trend", "any"): ("up or down", "trending", "trending up", "growing", "rising"),
    ("trend", "down"): (
        "trending down",
        "going down",
        "declining",
        "falling",
        "dropping",
    ),
    ("recency", "lately"): ("lately", "recently"),
    ("listing", "who"): ("which", "who", "whose", "list"),
    ("screen", "prescriber"): ("they", "their", "them", "this prescriber", "here"),
    ("negation", "not"): (
        "excluding",
        "except",
        "without",
        "outside",
        "not",
        "other than",
    ),
    ("harmless", "word"): STOP_WORDS,
}
NEGATION_TERMINATORS = ("for", "in", "among", "but")

_ALWAYS_PARSED_KINDS = (
    *conditions.CONDITION_KINDS,
    *("measure", "amount", "dimension", "cue", "trend", "screen", "harmless"),
)


def parse_questions(data: Commercial) -> DataFrame:
    """Parse the intent of each question and materialize the result.

    Each row has the question's ``matches``, conditions and period, the requested ``measures``, the
    ``wants_notes`` and ``wants_cohort`` flags, and any unparsed text in ``unread``. ``terms`` lists
    the explicitly named concepts, for use in note search. ``known`` and ``territory_id`` describe
    the prescriber on screen.
    """
    tokenized = data.questions.select(
        "question_id",
        "hcp_id",
        to_date("asked_at").alias("day"),
        tokens("question_text").alias("words"),
    )
    tokenized = materialize(
        tokenized.withColumn("wording", unhex(md5(array_join("words", " "))))
    )
    intents = _parse_intents(
        data, materialize(tokenized.select("wording", "words").distinct())
    )
    hcp_territories = data.profiles.select(
        "hcp_id", "territory_id", lit(True).alias("known")
    )
    with_territory = lookup_join(
        tokenized.drop("words"), hcp_territories, "hcp_id", "left", "question_id"
    )
    parsed = lookup_join(
        with_territory, intents, "wording", "inner", "question_id", tokenized
    )
    with_period = periods.with_period_from_phrases(parsed, periods.ALL_PERIODS).drop(
        "wording", "periods"
    )
    return materialize(with_period.withColumn("known", col("known").isNotNull()))


def _parse_intents(data: Commercial, distinct_texts: DataFrame) -> DataFrame:
    """Parse the intent of each distinct ``wording``, independent of date and prescriber."""
    negation_positions = F.filter("matches", lambda match: match["kind"] == "negation")[
        "position"
    ]
    parsed = conditions.with_conditions(
        _match_phrases(data, distinct_texts), negation_positions, NEGATION_TERMINATORS
    )
    is_volume_only = size(array_remove(matched_concepts("measure"), "volume")) == 0
    is_downtrend = array_contains(matched_concepts("trend"), "down")
    intent_flags = {
        "wants_notes": has_match(*NOTE_CUES),
        "wants_cohort": is_downtrend
        & is_volume_only
        & has_match("listing")
        & ~has_match("dimension"),
    }
    # "How much" implies volume only if the rest of the question is about prescribing.
    is_on_topic = (size("unread") == 0) | has_match(*conditions.CONDITION_KINDS)
    implied_measures = when(
        has_match("amount", "trend") & is_on_topic, array(lit("volume"))
    )
    measures = when(has_match("measure"), matched_concepts("measure")).otherwise(
        implied_measures
    )
    return materialize(
        parsed.withColumns(
            {
                "periods": periods.extract_period_phrases(periods.ALL_PERIODS),
                **intent_flags,
            }
        )
        .withColumn("unread", _unparsed_wording())
        .withColumn("measures", when(~col("wants_cohort"), measures))
        .withColumn(
            "matches", F.filter("matches", lambda match: match["kind"] != "harmless")
        )
        .drop("words")
    )


def _match_phrases(data: Commercial, distinct_texts: DataFrame) -> DataFrame:
    implied_rows = [
        {"kind": kind, "phrase": phrase, "concept": concept}
        for (kind, concept), phrases in IMPLIED_CONCEPT_PHRASES.items()
        for phrase in phrases
    ]
    implied_array = nested_literal(
        implied_rows, "array<struct<kind:string,phrase:string,concept:string>>"
    )
    extra_phrases = single_row_df(data.sources.spark, inline(implied_array)).union(
        conditions.build_group_phrases(data)
    )
    extra_glossary = Glossary(materialize(extra_phrases))
    spell_checker = Glossary(data["glossary"].unionByName(extra_glossary.table))
    corrected = materialize(spell_checker.corrected(distinct_texts, "wording", "words"))
    # Parsing costs far more than the shuffle, so repartition evenly across all cores.
    corrected = corrected.repartition(
        estimate_partitions(data.sources.spark, corrected.count()), "wording"
    )
    explicit_matches = data.glossary.with_matches(corrected, "wording", col("words"))
    explicit_matches = explicit_matches.withColumn(
        "terms", match_tags()
    ).withColumnRenamed("matches", "named")
    all_matches = extra_glossary.with_matches(explicit_matches, "wording", col("words"))
    return all_matches.withColumn("matches", concat("named", "matches")).drop("named")


def _unparsed_wording() -> Column:
    # Topic and "who" matches only count as parsed for note searches or prescriber lists.
    has_notes_cue = has_match("cue")
    parsed_kinds = array(
        *map(lit, _ALWAYS_PARSED_KINDS),
        *(when(has_notes_cue, kind) for kind in ("theme", "competitor", "action")),
        when(has_notes_cue | col("wants_cohort") | has_match("dimension"), "listing"),
        when(size(conditions.excluded_values()) > 0, "negation"),
    )

    def token_positions(match: Column) -> Column:
        return sequence(match["position"], match["position"] + match["length"] - 1)

    def is_parsed(match: Column, kinds: Column) -> Column:
        # "Noted lately" asks for the latest notes, whereas "volume lately" has an ambiguous period.
        cues = F.filter("matches", lambda cue: cue["kind"] == "cue")
        follows_cue = exists(
            cues, lambda c: c["position"] + c["length"] == match["position"]
        )
        kind = match["kind"]
        return array_contains(kinds, kind) | ((kind == "recency") & follows_cue)

    parsed_matches = bind_once(
        parsed_kinds,
        lambda kinds: F.filter("matches", lambda match: is_parsed(match, kinds)),
    )
    all_positions = transform("words", lambda _, index: index + 1)
    unparsed_positions = array_except(
        all_positions, flatten(transform(parsed_matches, token_positions))
    )
    unparsed_words = transform(
        unparsed_positions, lambda position: get("words", position - 1)
    )
    unparsed_words = array_except(unparsed_words, periods.applied_period_words())
    unapplied_periods = periods.unapplied_period_phrases()
    return bind_once(
        unparsed_words,
        lambda words: when(size(words) > 0, words).otherwise(unapplied_periods),
    )
