"""Test that answer jobs respect their parameters and are reproducible from their evidence.

The people, notes and questions in the hand-written tables are synthetic.
"""

import json
from decimal import Decimal

import pytest
import regex

from fieldlens.functions.text import tokens
from fieldlens.operators.semantic import Request
from fieldlens.plans import answers, metrics, search
from fieldlens.plans.answers.briefs import find_brief
from fieldlens.plans.commercial import Commercial
from fieldlens.sources.lake import Lake
from tests.awkward import ALIASES, GLOSSARY
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    days_ago,
    query,
    make_records,
    shuffled_rows,
    collect_sorted_tuples,
    write_sources,
)

QUESTIONS = make_records(
    "question_id hcp_id question_text",
    (1, "falls", "What is their Alfa volume, and what was said on nausea?"),
    (2, "lapsed", "Anything said?"),
    (3, "falls", "Where can I park?"),
    (4, None, "Volme by tier"),
    (5, "nobody", "Units?"),
    (6, "falls", "Was Rivalo an issue?"),
    (7, "falls", "Alfa market share"),
    (8, "falls", "Market share?"),
    (9, "falls", "Rank nordic accounts on units"),
    (10, None, "How much Alfa and BetaMax?"),
    (11, "falls", "What is on their mind?"),
)


@pytest.fixture(scope="module")
def story_dir(tmp_path_factory):
    """Write sources with prescribers named after their trend and one duplicate master row."""
    tiers = {
        "falls": "A",
        "lapsed": "A",
        "new": "A",
        "flat": "A",
        "dips": "A",
        "minor": "B",
    }
    master = [
        {
            "hcp_id": hcp,
            "hcp_full_name": "Dr. Åsa Ørnvik",
            "hcp_tier": tier,
            "territory_id": "T1",
        }
        for hcp, tier in tiers.items()
    ]
    volumes = [
        *[("falls", 90, 20), ("falls", 179, 20), ("falls", 89, 10), ("falls", 180, 7)],
        *[("lapsed", 100, 40), ("new", 0, 10), ("flat", 5, 10), ("flat", 95, 10)],
        *[("dips", 95, 10), ("dips", 5, 9), ("minor", 95, 10)],
    ]
    return write_sources(
        tmp_path_factory.mktemp("story"),
        hcp_master=master + master[:1],
        territory_performance=make_records(
            "territory_id region addressable_patients market_penetration",
            ("T1", "Nordics", 100, Decimal("0.25")),
        ),
        prescriptions=[
            {
                "prescription_id": str(index),
                "hcp_id": hcp,
                "product": "alfa",
                "prescription_date": days_ago(age_days),
                "quantity": quantity,
            }
            for index, (hcp, age_days, quantity) in enumerate(volumes)
        ],
        field_notes=make_records(
            "note_id hcp_id note_date note_text",
            ("N1", "falls", days_ago(9), "ØRNVIK reports nausea on Alfa."),
            ("N2", "falls", days_ago(2), "Met Dr. Bo Lind."),
            ("N3", "falls", days_ago(-1), "Dated ahead."),
        ),
        rep_questions=QUESTIONS,
        user_grants=make_records("user_id region", (1, "Nordics"), (2, "DACH")),
        label_aliases=ALIASES,
        glossary=[
            *GLOSSARY,
            {"kind": "measure", "phrase": "market share", "concept": "penetration"},
        ],
    )


def test_declining_cohort_contains_expected_prescribers(spark, story_dir):
    cohort = answers.declining_prescribers_with_notes(spark, story_dir)
    assert collect_sorted_tuples(
        cohort, "hcp_id", "hcp_name", "prior_qty", "recent_qty", "note_rank", "quote"
    ) == [
        ("dips", "***", 10, 9, None, None),
        ("falls", "***", 40, 10, 1, "Met ***."),
        ("falls", "***", 40, 10, 2, "*** reports nausea on Alfa."),
        ("lapsed", "***", 40, 0, None, None),
    ]


@pytest.mark.parametrize(
    ("parameters", "expected"),
    [
        ({"tier": "Tier 2"}, ["minor"]),
        ({"region": "DACH"}, []),
        ({"user_id": 1}, ["dips", "falls", "lapsed"]),
        ({"user_id": 2}, []),
        ({"min_drop": 0.5}, ["falls", "lapsed"]),
        ({"min_prescriptions": 2}, ["falls"]),
        ({"as_of": days_ago(-90)}, ["dips", "falls", "flat", "new"]),
    ],
)
def test_declining_cohort_respects_parameters(spark, story_dir, parameters, expected):
    cohort = answers.declining_prescribers_with_notes(
        spark, story_dir, n_notes=1, role="steward", **parameters
    )
    assert collect_sorted_tuples(cohort, "hcp_id", "hcp_name") == [
        (hcp, "Dr. Åsa Ørnvik") for hcp in expected
    ]


def test_explains_only_statistically_significant_declines(spark, story_dir):
    explanations = answers.explain_declines(spark, story_dir, min_z_score=1.0)
    assert collect_sorted_tuples(
        explanations, "hcp_id", "product", "product_lost_qty", "themes", "quote"
    ) == [
        ("falls", "Alfa", 30, "side_effects", "*** reports nausea on Alfa."),
        ("lapsed", "Alfa", 40, "", None),
        ("minor", "Alfa", 10, "", None),
    ]
    assert answers.explain_declines(spark, story_dir).isEmpty()


def test_briefs_are_overwritten_and_can_be_looked_up(spark, story_dir, output_dir):
    answers.pre_call_brief(spark, story_dir, output_dir, role="steward")
    assert (
        answers.pre_call_brief(spark, story_dir, output_dir, role="analyst").count()
        == 6
    )
    brief = find_brief(Lake(spark, output_dir), "falls")
    assert collect_sorted_tuples(brief, "hcp_name", "trend", "n_notes", "quote") == [
        (None, "down", 2, "Met ***.")
    ]


def test_evidence_reproduces_metrics_and_quotes_cited_notes(
    spark, awkward_dir, output_dir
):
    metric_rows = (
        answers.answer_evidence(spark, awkward_dir, output_dir)
        .orderBy("request")
        .collect()
    )
    for metric_row in metric_rows[:: len(metric_rows) // 3]:
        recomputed = metrics.metric_query(
            spark, awkward_dir, Request.from_json(metric_row.request)
        )
        assert collect_sorted_tuples(recomputed) == [(metric_row.volume,)]
    note_texts = {
        r["note_id"]: r["redacted_text"]
        for r in query(awkward_dir, "FROM redacted_notes")
    }
    citations = [
        (r.hcp_id, r.product, n, note_texts[n])
        for r in metric_rows
        for n in r.note_ids.split(",")
        if n
    ]
    evidence = Lake(spark, output_dir)["app.answer_evidence"].read()
    assert_same_rows(
        collect_sorted_tuples(evidence, "hcp_id", "product", "note_id", "quote"),
        citations,
    )


def test_stored_answer_is_reproducible_from_its_request(spark, awkward_dir, output_dir):
    answers.answer_questions(spark, awkward_dir, output_dir)
    stored_df = Lake(spark, output_dir)["app.answers"].read()
    assert stored_df.filter("(volume IS NULL) <> (request IS NULL)").isEmpty()
    for answer in stored_df.filter("volume > 0").orderBy("question_id").take(4):
        recomputed = metrics.metric_query(
            spark, awkward_dir, Request.from_json(answer.request)
        ).first()
        assert (recomputed.n_prescriptions, recomputed.volume) == (
            answer.n_prescriptions,
            answer.volume,
        )


def test_replies_contain_metrics_quotes_or_refusal_reason(spark, story_dir):
    replies = {
        row.question_id: row
        for row in answers.compose_answer_text(spark, story_dir).collect()
    }
    assert replies[1].answer_text == (
        "falls is a Tier 1 prescriber in T1 (Nordics)."
        " Volume of Alfa for falls up to 2026-06-30: 57 units."
        ' Note N1 of 2026-06-21 says: "*** reports nausea on Alfa."'
    )
    assert replies[2].answer_text.endswith(
        "Nobody had written a note on them by 2026-06-30."
    )
    assert replies[6].answer_text.endswith(
        'No note on them touches on this. The latest, N2 of 2026-06-28, says: "Met ***."'
    )
    assert replies[8].answer_text.endswith(
        "Market penetration for T1 this quarter: 25.0%."
    )
    assert replies[4].answer_text == (
        "Volume by tier up to 2026-06-30: Tier 1 146 units; Tier 2 10 units."
    )
    assert replies[11].answer_text.endswith(
        '). The latest note, N2 of 2026-06-28, says: "Met ***."'
    )
    refusals = {
        question_id: row.refusal
        for question_id, row in replies.items()
        if row.status == "refused"
    }
    assert refusals == {3: "off_topic", 5: "unknown_prescriber", 7: "unanswerable"}


@pytest.mark.parametrize("source", ["medium_dir", "awkward_dir", "empty_dir"])
def test_every_question_gets_one_reply_without_pii(spark, request, source):
    source_dir = request.getfixturevalue(source)
    replies = {
        row.question_id: row
        for row in answers.compose_answer_text(spark, source_dir).collect()
    }
    questions = {
        row["question_id"]: row for row in query(source_dir, "FROM rep_questions")
    }
    notes = {row["note_id"]: row for row in query(source_dir, "FROM redacted_notes")}
    assert replies.keys() == questions.keys()
    for question_id, reply in replies.items():
        assert not regex.search(r"Dr\. \p{Lu}|\w@\w", reply.answer_text)
        if reply.note_id:
            assert notes[reply.note_id]["redacted_text"] in reply.answer_text
            assert notes[reply.note_id]["hcp_id"] == questions[question_id]["hcp_id"]

    # Replies apply spelling correction, so only compare questions without typos: these must
    # cite the same note as answer_questions.
    data = Commercial(spark, source_dir)
    question_tokens = tokens("question_text")
    corrected_df = data.glossary.corrected(
        data.questions.withColumn("read", question_tokens), "question_id", "read"
    )
    typo_free_df = corrected_df.filter(corrected_df["read"] == question_tokens)
    answers_df = answers.answer_questions(spark, source_dir).join(
        typo_free_df, "question_id", "left_semi"
    )
    for question_id, note_id in collect_sorted_tuples(
        answers_df.dropna(subset="note_id"), "question_id", "note_id"
    ):
        assert replies[question_id].note_id == note_id


def test_translates_questions_to_requests_and_results(spark, story_dir):
    translated = answers.translate_questions(spark, story_dir, top=2)
    assert sorted(
        collect_sorted_tuples(translated, "question_id", "status", "cell", "value")
    ) == [
        (1, "answered", "{}", 57.0),
        (2, "for_notes", None, None),
        (3, "not_understood", None, None),
        (4, "answered", '{"tier":"Tier 1"}', 146.0),
        (4, "answered", '{"tier":"Tier 2"}', 10.0),
        (5, "unknown_prescriber", None, None),
        (6, "for_notes", None, None),
        (7, "unanswerable", None, None),
        (8, "answered", "{}", 0.25),
        (9, "answered", '{"hcp_id":"falls"}', 57.0),
        (9, "answered", '{"hcp_id":"lapsed"}', 40.0),
        (10, "answered", '{"product":"Alfa"}', 156.0),
        (11, "for_notes", None, None),
    ]


@pytest.mark.parametrize("source", ["small_dir", "awkward_dir", "empty_dir"])
def test_translated_request_matches_standalone_metric_query(spark, request, source):
    source_dir = request.getfixturevalue(source)
    rows = answers.translate_questions(spark, source_dir).collect()
    questions = query(source_dir, "SELECT question_id FROM rep_questions")
    assert {row.question_id for row in rows} == {
        row["question_id"] for row in questions
    }
    results_by_request = {}
    for row in rows:
        if row.status == "answered":
            results_by_request.setdefault(row.request, set()).add((row.cell, row.value))
    for request_json in sorted(results_by_request)[
        :: max(len(results_by_request) // 8, 1)
    ]:
        metric_request = Request.from_json(request_json)
        expected = [
            (
                *(value and str(value) for value in row[:-1]),
                None if row[-1] is None else float(row[-1]),
            )
            for row in metrics.metric_query(spark, source_dir, metric_request).collect()
        ]
        actual = [
            (*map(json.loads(cell).get, metric_request.dimensions), value)
            for cell, value in results_by_request[request_json]
        ]
        assert_same_rows(actual, expected)


def test_searches_can_use_stored_index(spark, awkward_dir, small_dir, output_dir):
    search.build_note_index(spark, small_dir, output_dir)
    search.build_note_index(spark, awkward_dir, output_dir)
    for job in (search.keyword_search, search.filtered_search):
        assert_matches_sql(
            job, job(spark, awkward_dir, index_dir=output_dir), awkward_dir
        )


def test_aggregates_only_requested_prescribers(spark, tmp_path):
    sales = [
        {
            "hcp_id": f"H{n % 100}",
            "quantity": 2,
            "prescription_date": days_ago(n // 100 * 31),
        }
        for n in range(2_000)
    ]
    source_dir = write_sources(
        tmp_path,
        hcp_master=[{"hcp_id": f"H{n}"} for n in range(100)],
        prescriptions=sales,
        rep_questions=[
            {"question_id": 1, "hcp_id": "H7", "question_text": "Units per month"}
        ],
        glossary=GLOSSARY,
    )
    with shuffled_rows(spark) as shuffle_row_counts:
        translated = answers.translate_questions(spark, source_dir)
    assert collect_sorted_tuples(translated, "value") == [(2,)] * 20
    assert max(shuffle_row_counts) < len(sales) / 2
