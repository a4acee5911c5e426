"""Parse a question's time period into a date range relative to the ``day`` it was asked."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_except,
    array_join,
    call_function,
    coalesce,
    col,
    date_add,
    date_sub,
    get,
    least,
    lit,
    make_date,
    regexp_extract_all,
    split,
    when,
)

from fieldlens.functions.arrays import nested_literal

MONTH_NAMES = "january february march april may june july august september october november december"
# Starting month number for each month name, northern-hemisphere season and quarter.
START_MONTHS = {
    **{name: number for number, name in enumerate(MONTH_NAMES.split(), 1)},
    **{"spring": 3, "summer": 6, "autumn": 9, "winter": 12},
    **{"q1": 1, "q2": 4, "q3": 7, "q4": 10},
}
_COUNT = "[1-9][0-9]{0,2}"
_YEAR = "20[0-9]{2}"
_UNIT = "(?:week|month|quarter|year)"
_PREPOSITION_PATTERN = "(?:in|for|during|since)"


class PeriodPattern(NamedTuple):
    """A regex over lowercase words, and a parser that returns a match's first and last date."""

    pattern: str
    dates: Callable[[Column, Column], tuple[Column, Column]]


def _parse_previous_unit(words: Column, day: Column) -> tuple[Column, Column]:
    end = date_sub(_start_of(words[1], day), 1)
    return _start_of(words[1], end), end


def _parse_current_unit(words: Column, day: Column) -> tuple[Column, Column]:
    return _start_of(when(words[0] == "this", words[1]).otherwise(words[0]), day), day


def _parse_trailing_period(words: Column, day: Column) -> tuple[Column, Column]:
    count = words[1].cast("int")
    days = when(words[2] == "weeks", 7 * count).otherwise(count)
    months_ago = when(words[2] == "months", add_months(day, -count))
    return date_add(coalesce(months_ago, date_sub(day, days)), 1), day


def _parse_year(words: Column, day: Column) -> tuple[Column, Column]:
    return _in_or_since_range(
        words, day, make_date(words[1].cast("int"), lit(1), lit(1)), 12
    )


def _parse_part_of_year(words: Column, day: Column) -> tuple[Column, Column]:
    """Parse a month, quarter or season. Without a year, use the latest one that has started."""
    month = nested_literal(START_MONTHS, "map<string,int>")[words[1]]
    year = coalesce(
        get(words, 2).cast("int"), F.year(day) - (F.month(day) < month).cast("int")
    )
    n_months = when(words[1].isin(MONTH_NAMES.split()), 1).otherwise(3)
    return _in_or_since_range(words, day, make_date(year, month, lit(1)), n_months)


BASIC_PERIODS = (
    PeriodPattern("last (?:month|quarter|year)", _parse_previous_unit),
    PeriodPattern(f"last {_COUNT} days", _parse_trailing_period),
    PeriodPattern(f"in {_YEAR}", _parse_year),
    PeriodPattern("since spring", _parse_part_of_year),
)

ALL_PERIODS = (
    PeriodPattern(f"(?:last|previous) {_UNIT}", _parse_previous_unit),
    PeriodPattern(f"this {_UNIT}|{_UNIT} to date", _parse_current_unit),
    PeriodPattern(
        f"(?:last|past) {_COUNT} (?:days|weeks|months)", _parse_trailing_period
    ),
    PeriodPattern(f"{_PREPOSITION_PATTERN} {_YEAR}", _parse_year),
    PeriodPattern(
        f"{_PREPOSITION_PATTERN} (?:{'|'.join(START_MONTHS)})(?: {_YEAR})?",
        _parse_part_of_year,
    ),
)


def with_period(questions: DataFrame, periods: Sequence[PeriodPattern]) -> DataFrame:
    """Add ``date_from`` and ``date_to`` for the first period matched in a question's ``words``.

    ``date_to`` is capped at ``day``; with no match, it is ``day`` and ``date_from`` is null. The
    ``periods`` column holds every matched phrase, so callers can detect those that weren't applied.
    """
    return with_period_from_phrases(
        questions.withColumn("periods", extract_period_phrases(periods)), periods
    )


def extract_period_phrases(periods: Sequence[PeriodPattern]) -> Column:
    """Extract every phrase in a question's ``words`` that matches one of ``periods``."""
    combined_pattern = "|".join(period.pattern for period in periods)
    whole_word_pattern = lit(f"(?<![^ ])(?:{combined_pattern})(?![^ ])")
    return regexp_extract_all(array_join("words", " "), whole_word_pattern, 0)


def with_period_from_phrases(
    questions: DataFrame, periods: Sequence[PeriodPattern]
) -> DataFrame:
    """Like :func:`with_period`, with ``periods`` precomputed by :func:`extract_period_phrases`."""
    first_phrase = get("periods", 0)
    day = col("day")
    dates = coalesce(
        *(
            when(
                first_phrase.rlike(f"^(?:{pattern})$"),
                array(*parse(split(first_phrase, " "), day)),
            )
            for pattern, parse in periods
        )
    )
    return (
        questions.withColumn("_dates", dates)
        .withColumns(
            {"date_from": get("_dates", 0), "date_to": least(get("_dates", 1), day)}
        )
        .drop("_dates")
    )


def applied_period_words() -> Column:
    """Return the words of the period phrase that :func:`with_period` applied."""
    return split(coalesce(get("periods", 0), lit("")), " ")


def unapplied_period_phrases() -> Column:
    """Return the period phrases that :func:`with_period` matched but did not apply."""
    return array_except("periods", array(get("periods", 0)))


def _start_of(unit: Column, day: Column) -> Column:
    return call_function("trunc", day, unit)


def _in_or_since_range(
    words: Column, day: Column, start: Column, n_months: Column | int
) -> tuple[Column, Column]:
    end = date_sub(add_months(start, n_months), 1)
    return start, when(words[0] == "since", day).otherwise(end)
