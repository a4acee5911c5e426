"""Tests that natural-language questions produce the expected requests and hand-computed values.

The prescribers, notes and questions are synthetic. Each quantity is a distinct power of two, so a
total identifies exactly which prescriptions were counted.
"""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest

from fieldlens.operators.semantic import Request
from fieldlens.plans import answers, metrics
from fieldlens.sources.lake import Lake
from fieldlens.sources.schemas import SCHEMAS
from tests.awkward import ALIASES, GLOSSARY
from tests.support import query, make_records, collect_sorted_tuples, write_sources

TODAY = "2026-05-20"
FLAGSHIP_QUESTION = (
    "Which high-tier prescribers in the Nordics are trending down,"
    " and what have reps noted about them?"
)

PRESCRIPTIONS = [
    ("dane", "alfa", date(2025, 2, 10), 1),
    ("dane", "betamax", date(2025, 12, 31), 2),
    ("swede", "alfa", date(2025, 7, 1), 4),
    ("dane", "alfa", date(2026, 3, 1), 8),
    ("swede", "betamax", date(2026, 4, 20), 16),
    ("other", "alfa", date(2026, 4, 21), 32),
    ("dane", "alfa", date(2026, 5, 20), 64),
    ("dane", "alfa", date(2026, 1, 1), 128),
    ("dane", "alfa", date(2026, 5, 21), 256),
]

# (question, selected prescriber, start date, end date, other filters, expected volume)
ANSWERED_CASES = [
    ("What is the total volume?", None, None, TODAY, {}, 255),
    ("What was the volume last quarter?", None, "2026-01-01", "2026-03-31", {}, 136),
    ("Units last month", None, "2026-04-01", "2026-04-30", {}, 48),
    ("Units last year", None, "2025-01-01", "2025-12-31", {}, 7),
    ("Volume this week", None, "2026-05-18", TODAY, {}, 64),
    ("Volume year to date", None, "2026-01-01", TODAY, {}, 248),
    ("Volume in the last 30 days", None, "2026-04-21", TODAY, {}, 96),
    ("Volume in the past 3 months", None, "2026-02-21", TODAY, {}, 120),
    ("Volume since spring", None, "2026-03-01", TODAY, {}, 120),
    ("Volume since July", None, "2025-07-01", TODAY, {}, 254),
    ("Volume in February 2025", None, "2025-02-01", "2025-02-28", {}, 1),
    ("Volume in Q4", None, "2025-10-01", "2025-12-31", {}, 2),
    ("Volume in 2026", None, "2026-01-01", TODAY, {}, 248),
    (
        "What is the volume in Denmark?",
        "swede",
        None,
        TODAY,
        {"country": "Denmark"},
        203,
    ),
    ("Vloume in Swedn", None, None, TODAY, {"country": "Sweden"}, 20),
    (
        "Units for Cardiology in 2025",
        *(None, "2025-01-01", "2025-12-31", {"specialty": "Cardiology"}, 3),
    ),
    ("Tier 1 units", None, None, TODAY, {"tier": "Tier 1"}, 223),
    ("Volume excluding the Nordics", None, None, TODAY, {"not region": "Nordics"}, 32),
    ("Volume outside Denmark", "dane", None, TODAY, {"not country": "Denmark"}, 52),
    (
        "Units except Alfa in Sweden",
        *(None, None, TODAY, {"not product": "Alfa", "country": "Sweden"}, 16),
    ),
    (
        "What was their volume in the last 30 days?",
        *("dane", "2026-04-21", TODAY, {"hcp_id": "dane"}, 64),
    ),
    (
        "How much Alfa do they write?",
        *("swede", None, TODAY, {"product": "Alfa", "hcp_id": "swede"}, 4),
    ),
    (
        "Their units without Alfa",
        "dane",
        None,
        TODAY,
        {"not product": "Alfa", "hcp_id": "dane"},
        2,
    ),
]

# (question, selected prescriber, expected status, expected unparsed text)
UNANSWERED_CASES = [
    ("How much does parking cost?", "dane", "not_understood", None),
    ("Turn up the volume on my tablet", "dane", "unclear", "turn up tablet"),
    ("Volume in Germany", None, "unclear", "germany"),
    ("Volume in Nørre By", None, "unclear", "nørre"),
    ("Volume before 2026", None, "unclear", "before 2026"),
    ("Volume last month versus this month", None, "unclear", "this month"),
    ("Volume excluding samples", None, "unclear", "excluding samples"),
    ("Rivalo units", "dane", "unclear", "rivalo"),
    ("Volume lately", None, "unclear", "lately"),
    ("Average units", None, "unclear", "average"),
    ("Market share last year", None, "unanswerable", None),
    ("What is their volume?", None, "no_prescriber", None),
    ("Volume in 2024", None, "no_data", None),
    (FLAGSHIP_QUESTION, "swede", "for_cohort", None),
]

# (question, selected prescriber, expected full reply)
REPLY_CASES = [
    (
        "Are we up or down in the Nordics?",
        "other",
        "Volume for Nordics is down: 130 units from 2025-11-22 to 2026-02-19,"
        " then 88 units from 2026-02-20 to 2026-05-20.",
    ),
    (
        "Is their Alfa volume growing in the last 10 days?",
        "dane",
        "dane is a Tier 1 prescriber in T1 (Nordics). Volume of Alfa for dane is up:"
        " 0 units from 2026-05-01 to 2026-05-10, then 64 units from 2026-05-11 to 2026-05-20.",
    ),
    (
        "Compare Alfa and BetaMax units in 2025 outside Sweden",
        None,
        "Volume of Alfa and BetaMax excluding Sweden by product from 2025-01-01 to 2025-12-31:"
        " BetaMax 2 units; Alfa 1 units.",
    ),
    (
        "Market share outside the Nordics",
        None,
        "Market penetration excluding Nordics this quarter: 40.0%.",
    ),
    (
        "Who is declining?",
        None,
        "Prescribers with less volume in the 90 days to 2026-05-20 than in those before: 1.\n"
        'dane fell from 130 to 72 units. Note N1 of 2026-05-01 says: "*** has left town."',
    ),
    (
        "Who is declining on Alfa?",
        None,
        "I could not apply all your wording, so I give no figure rather than a wrong one.",
    ),
    (
        "How much is a train ticket?",
        "dane",
        "I can only answer questions about prescribing figures and field notes.",
    ),
]
CASES = [*ANSWERED_CASES, *UNANSWERED_CASES, *REPLY_CASES]


def write_question_sources(source_dir, extra_phrases=()):
    phrases = [("region", "nordics", "Nordics"), ("tier", "high tier", "Tier 1")]
    phrases += [("measure", "market share", "penetration"), ("cue", "noted", "notes")]
    return write_sources(
        source_dir,
        hcp_master=make_records(
            "hcp_id specialty country territory_id hcp_tier",
            ("dane", "Cardiology", "DK", "T1", "A"),
            ("swede", "Nephrology", "Sweden", "T1", "A"),
            ("other", None, None, "T2", "B"),
        ),
        territory_performance=make_records(
            "territory_id region addressable_patients market_penetration",
            ("T1", "Nordics", 100, Decimal("0.25")),
            *[
                ("T2", "DACH", 100, Decimal("0.1")),
                ("T3", "Iberia", 300, Decimal("0.5")),
            ],
        ),
        prescriptions=make_records(
            "prescription_id hcp_id product prescription_date quantity",
            *[(str(i), *row) for i, row in enumerate(PRESCRIPTIONS)],
        ),
        field_notes=make_records(
            "note_id hcp_id note_date note_text",
            ("N1", "dane", date(2026, 5, 1), "Dr. Ada Ek has left town."),
            ("N2", "dane", date(2026, 5, 21), "Written after the question."),
        ),
        rep_questions=make_records(
            "question_id question_text hcp_id asked_at",
            *[(i, *case[:2], datetime(2026, 5, 20, 9)) for i, case in enumerate(CASES)],
        ),
        label_aliases=[
            *ALIASES,
            {"kind": "country", "spelling": "sweden", "canonical": "Sweden"},
        ],
        glossary=[
            *GLOSSARY,
            *make_records("kind phrase concept", *phrases, *extra_phrases),
        ],
    )


def collect_by_question(df):
    return {CASES[row.question_id][0]: row for row in df.collect()}


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    return write_question_sources(tmp_path_factory.mktemp("questions"))


@pytest.fixture(scope="module")
def translated(spark, story_dir):
    return collect_by_question(answers.translate_questions(spark, story_dir))


@pytest.fixture(scope="module")
def replies(spark, story_dir):
    return collect_by_question(answers.compose_answer_text(spark, story_dir))


@pytest.mark.parametrize("case", ANSWERED_CASES, ids=lambda case: case[0])
def test_all_filters_are_applied_to_request_and_reply(translated, replies, case):
    question, _, start_date, end_date, filters, volume = case
    row = translated[question]
    request = json.loads(translated[question].request)
    date_range = request["filters"].pop("date")
    excluded = {
        f"not {name}": values for name, values in request.get("excluded", {}).items()
    }
    assert (date_range.get("low"), date_range["high"]) == (start_date, end_date)
    assert request["filters"] | excluded == {
        name: [value] for name, value in filters.items()
    }
    assert (row.status, row.measure, row.value) == ("answered", "volume", volume)
    assert replies[question].answer_text.endswith(f"to {end_date}: {volume} units.")
    assert replies[question].requests == f"[{row.request}]"


@pytest.mark.parametrize("case", UNANSWERED_CASES, ids=lambda case: case[0])
def test_unresolved_questions_return_no_value(translated, replies, case):
    question, _, status, unparsed_text = case
    row = translated[question]
    assert (row.status, row.unread, row.value) == (status, unparsed_text, None)
    assert (replies[question].status == "answered") == (
        status in ("no_data", "for_cohort")
    )


@pytest.mark.parametrize("case", REPLY_CASES, ids=lambda case: case[0])
def test_replies_match_expected_text(replies, case):
    assert replies[case[0]].answer_text == case[2]


def test_unrelated_glossary_entries_do_not_change_replies(spark, replies, tmp_path):
    unrelated_phrases = [("city", f"xqz{i} town", f"Town {i}") for i in range(2_000)]
    assert (
        collect_by_question(
            answers.compose_answer_text(
                spark, write_question_sources(tmp_path, unrelated_phrases)
            )
        )
        == replies
    )


def test_flagship_question_returns_declining_prescriber_cohort(
    spark, small_dir, tmp_path, output_dir
):
    tables = {table: query(small_dir, f"FROM {table}") for table in SCHEMAS}
    tables["rep_questions"] = [{"question_id": 1, "question_text": FLAGSHIP_QUESTION}]
    source_dir = write_sources(tmp_path, **tables)
    (reply,) = answers.compose_answer_text(spark, source_dir, output_dir).collect()
    columns = ["hcp_id", "prior_qty", "recent_qty", "note_rank", "note_id", "quote"]
    expected = collect_sorted_tuples(
        answers.declining_prescribers_with_notes(spark, small_dir), *columns
    )
    assert (
        collect_sorted_tuples(
            Lake(spark, output_dir)["app.reply_cohorts"].read(), *columns
        )
        == expected
    )
    assert (reply.status, reply.tool) == ("answered", "cohort")
    latest_quotes = [
        (hcp_id, quote) for hcp_id, _, _, rank, _, quote in expected if rank == 1
    ]
    assert latest_quotes and all(
        part in reply.answer_text for pair in latest_quotes for part in pair
    )


def test_scoped_answers_store_request_and_flag_unapplied_terms(
    spark, story_dir, output_dir
):
    answers.answer_scoped_questions(spark, story_dir, output_dir)
    stored = collect_by_question(Lake(spark, output_dir)["app.scoped_answers"].read())
    expected = {
        "Volume excluding the Nordics": (32, []),
        "Units for Cardiology in 2025": (3, []),
        "Volume since July": (255, ["since", "july"]),
        "Volume outside Denmark": (203, ["outside"]),
        "Volume excluding samples": (255, ["excluding"]),
    }
    for question, (volume, unapplied) in expected.items():
        assert (stored[question].volume, stored[question].unapplied) == (
            volume,
            unapplied,
        )
        replayed_df = metrics.metric_query(
            spark, story_dir, Request.from_json(stored[question].request)
        )
        assert collect_sorted_tuples(replayed_df) == [(volume,)]
