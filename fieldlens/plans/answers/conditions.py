"""Parse the product and prescriber-group filters that a question includes or excludes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    concat,
    get,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from fieldlens.operators.joins import union_by_name
from fieldlens.plans.commercial import Commercial

# Condition kinds that filter prescribers. Each is also a dimension of the semantic model.
GROUP_KINDS = ("tier", "specialty", "country", "region")
CONDITION_KINDS = ("product", *GROUP_KINDS)


def build_group_phrases(data: Commercial) -> DataFrame:
    """Build glossary rows for countries and specialties, which the base glossary lacks.

    Two-letter country codes are excluded, since "no" is far more often a word than Norway's code.
    """
    country_aliases = data["label_aliases"].filter(
        "kind = 'country' AND length(spelling) > 2"
    )
    specialties = data["hcp_master"].select("specialty").dropna().distinct()
    return union_by_name(
        df.toDF("kind", "phrase", "concept")
        for df in (
            country_aliases.select("kind", "spelling", "canonical"),
            specialties.select(lit("specialty"), "specialty", "specialty"),
        )
    )


def with_conditions(
    df: DataFrame, negation_positions: Column, reset_words: Sequence[str] = ()
) -> DataFrame:
    """Add the arrays ``<kind>`` and ``not_<kind>`` for each condition kind, based on ``matches``.

    A condition is an exclusion if it follows a word position in ``negation_positions``. Any of the
    ``reset_words`` directly after a condition ends the negation, as in "except Norway for tier 1".
    """
    condition_matches = F.filter(
        "matches", lambda match: match["kind"].isin(*CONDITION_KINDS)
    )
    end_positions = transform(
        condition_matches, lambda match: match["position"] + match["length"]
    )
    reset_positions = F.filter(
        end_positions, lambda end: get("words", end - 1).isin(*reset_words)
    )

    def last_before(positions_col: str, match: Column) -> Column:
        earlier = F.filter(positions_col, lambda position: position < match["position"])
        return coalesce(array_max(earlier), lit(0))

    def get_values(kind: str, excluded: bool) -> Column:
        def is_selected(match: Column) -> Column:
            negated = last_before("_negations", match) > last_before(
                "_resumptions", match
            )
            return (match["kind"] == kind) & (negated == excluded)

        return sort_array(array_distinct(F.filter("matches", is_selected)["concept"]))

    return (
        df.withColumns(
            {"_negations": negation_positions, "_resumptions": reset_positions}
        )
        .withColumns({kind: get_values(kind, False) for kind in CONDITION_KINDS})
        .withColumns(
            {f"not_{kind}": get_values(kind, True) for kind in CONDITION_KINDS}
        )
        .drop("_negations", "_resumptions")
    )


def excluded_values(kinds: Sequence[str] = CONDITION_KINDS) -> Column:
    """Return all values of the given kinds that a question excludes."""
    return concat(*(f"not_{kind}" for kind in kinds))


def has_group_condition() -> Column:
    """Return whether a question filters by prescriber group, overriding the on-screen one."""
    return size(concat(*GROUP_KINDS, excluded_values(GROUP_KINDS))) > 0


def own_value_filter(col_name: str, condition: Column) -> dict[str, Column]:
    """Build arrays that filter a request to the row's ``col_name`` value if ``condition`` holds."""
    empty = array().cast("array<string>")
    return {
        col_name: when(condition, array(col_name)).otherwise(empty),
        f"not_{col_name}": empty,
    }
