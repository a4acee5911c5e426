"""Test job output on a tiny synthetic dataset against hand-computed expected rows."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from fieldlens.jobs import JOBS
from fieldlens.plans import search
from fieldlens.sources.lake import Lake
from tests.awkward import ALIASES, GLOSSARY
from tests.support import (
    assert_same_rows,
    days_ago,
    make_records,
    collect_sorted_tuples,
    write_sources,
)

JUNE, JULY = date(2026, 6, 1), date(2026, 7, 1)


def make_embedding(x, y):
    return [float(x), float(y)] + [0.0] * 30


@pytest.fixture(scope="module")
def source_dir(tmp_path_factory):
    received_at = datetime(2026, 6, 30)
    resent_at = datetime(2026, 7, 3)
    return write_sources(
        tmp_path_factory.mktemp("by_hand"),
        hcp_master=make_records(
            "hcp_id hcp_full_name specialty country territory_id hcp_tier onboarded_date",
            *[("a", "Dr. Ada", "Skin", "DK", "T1", "A", days_ago(95))] * 2,
            ("b", " ", "Skin", "Denmark", "T1", "B", days_ago(400)),
            ("b", None, "Skin", "Denmrk", "T2", "B", days_ago(300)),
            ("c", None, "Skin", "DK", "T9", None, None),
        ),
        hcp_targeting=make_records(
            "hcp_id priority hcp_tier digital_engagement_score",
            *[
                ("a", "high", "Tier 1", 101),
                ("b", None, "Tier 3", 50),
                ("z", None, "Tier 3", None),
            ],
        ),
        territory_performance=make_records(
            "territory_id region addressable_patients market_penetration active_reps",
            *[
                ("T1", "Nordics", 2_000, Decimal("0.5"), 4),
                ("T2", "DACH", 0, Decimal("1.2"), 0),
            ],
        ),
        prescriptions=make_records(
            "prescription_id hcp_id product prescription_date quantity received_at",
            ("1", "a", "alfa", days_ago(100), 40, received_at),
            ("2", "a", "Alfa", days_ago(0), 5, received_at),
            ("3", "a", "Alfa", days_ago(0), 5, resent_at),
            ("4", "b", "alfa", days_ago(89), 30, received_at),
            ("5", "b", "alfa", days_ago(-1), -2, received_at),
            ("6", "x", "alfa", days_ago(2), 61, received_at),
            ("7", None, "beta-max", days_ago(3), None, received_at),
        ),
        field_notes=make_records(
            "note_id hcp_id region note_date note_text",
            ("N1", "a", "Nordics", days_ago(96), "Ada called. Nausea, nausea again."),
            ("N2", "a", "DACH", days_ago(1), "Alfa nausea."),
            ("N3", "b", None, days_ago(600), "Q3: 12 patients, Rivalo 6 weeks"),
            ("N4", None, None, days_ago(1), None),
        ),
        note_vectors=make_records(
            "note_id embedding",
            ("N2", make_embedding(1, 1)),
            ("N3", make_embedding(1, 0)),
            ("N9", None),
        ),
        saved_searches=make_records(
            "search_id query_text embedding",
            *[(1, "Nausea ada nausea", make_embedding(2, 0)), (2, "alfa weeks", None)],
        ),
        search_judgments=make_records(
            "judgment_id search_id note_id grade",
            *[(1, 1, "N2", 1), (2, 1, "N2", 3), (3, 1, "lost", 2), (4, 1, "N1", 9)],
            (5, 2, "N2", 0),
        ),
        label_aliases=ALIASES,
        glossary=GLOSSARY,
    )


# BM25 IDF values. After redaction the three notes have 4, 2 and 6 tokens. "nausea" appears in
# two notes, other terms in one.
COMMON = math.log(1 + 1.5 / 2.5)
RARE = math.log(1 + 2.5 / 1.5)

# Job name -> (filter condition, *expected rows after filtering).
EXPECTED = {
    "keyword_search": (
        "true",
        (1, 1, "N1", COMMON * 4.4 / 3.2),
        (1, 2, "N2", COMMON * 2.2 / 1.75),
        (2, 1, "N2", RARE * 2.2 / 1.75),
        (2, 2, "N3", RARE * 2.2 / 2.65),
    ),
    "hybrid_search": (
        "search_id = 1",
        (1, 1, "N2", 2, 2, 2 / 62),
        (1, 2, "N1", 1, None, 1 / 61),
        (1, 3, "N3", None, 1, 1 / 61),
    ),
    "quote_search_hits": (
        "search_id = 1",
        (1, 1, "N1", 12, "Nausea, nausea again.", 1),
        (1, 2, "N2", 0, "Alfa nausea.", 1),
    ),
    "territory_scorecard": (
        "true",
        ("T1", "Nordics", 4, 2_000, Decimal("0.500"), 2, 2, 80, 20.0, 40.0),
        ("T2", "DACH", 0, 0, None, 0, 0, 0, None, None),
        ("T9", None, None, None, None, 1, 0, 0, None, None),
    ),
    "peer_rank": (
        "true",
        ("a", "Skin", "Denmark", 50, 1, 1.0, 0.625, "High", 101),
        ("b", "Skin", "Denmark", 30, 2, 0.5, 0.375, None, 50),
        ("c", "Skin", "Denmark", 0, 3, 0.0, 0.0, None, None),
    ),
    "trend_direction": (
        "true",
        ("a", "Alfa", 1, 2, 40, 10, "down", -0.75),
        ("b", "Alfa", 0, 1, 0, 30, "up", None),
    ),
    "check_completeness": (
        "column_name IN ('hcp_full_name', 'note_text', 'specialty')",
        ("hcp_master", "hcp_full_name", 5, 2, 1, 0.6),
        ("hcp_master", "specialty", 5, 0, 0, 0.0),
        ("field_notes", "note_text", 4, 1, 0, 0.25),
    ),
    "check_uniqueness": (
        "true",
        ("hcp_master", "a", None, None, 2, 1, "exact"),
        ("hcp_master", "b", None, None, 2, 2, "conflicting"),
        ("prescriptions", "a", "Alfa", days_ago(0), 2, 1, "exact"),
    ),
    "check_references": (
        "true",
        ("prescriptions", "hcp_master", 7, 1, 1, 1, 1),
        ("field_notes", "hcp_master", 4, 1, 0, 0, 1),
        ("hcp_targeting", "hcp_master", 3, 0, 1, 1, 1),
        ("hcp_master", "territory_performance", 5, 0, 1, 1, 0),
        ("note_vectors", "field_notes", 3, 0, 1, 1, 2),
    ),
    "check_ranges": (
        "true",
        ("prescriptions", "quantity", 6, 1, 1, 1 / 3),
        ("prescriptions", "copay_amount", 0, 0, 0, None),
        ("prescriptions", "prescription_date", 7, 0, 1, 1 / 7),
        ("field_notes", "note_date", 4, 1, 0, 0.25),
        ("hcp_targeting", "digital_engagement_score", 2, 0, 1, 0.5),
        ("territory_performance", "market_penetration", 2, 0, 1, 0.5),
        ("territory_performance", "active_reps", 2, 1, 0, 0.5),
    ),
    "check_label_domains": (
        "column_name IN ('country', 'priority')",
        ("hcp_master", "country", "DK", "Denmark", "alias", 3),
        ("hcp_master", "country", "Denmark", "Denmark", "canonical", 1),
        ("hcp_master", "country", "Denmrk", None, "unknown", 1),
        ("hcp_targeting", "priority", "high", "High", "alias", 1),
        ("hcp_targeting", "priority", None, None, "missing", 2),
    ),
    "check_tier_agreement": (
        "true",
        ("Tier 1", "Tier 1", 1, 0.5, 50, False),
        ("Tier 2", "Tier 3", 1, 0.5, 30, True),
    ),
    "check_event_consistency": (
        "true",
        ("prescription_before_onboarding", 5, 1, 1, 0.2),
        ("note_before_onboarding", 3, 2, 2, 2 / 3),
        ("note_region_differs", 2, 1, 1, 0.5),
    ),
    "check_join_fanout": (
        "true",
        ("hcp_master", 5, 78, 10, 156, 2, 2.0),
        ("hcp_targeting", 5, 78, 5, 78, 1, 1.0),
        ("field_notes", 5, 78, 8, 128, 2, 128 / 78),
    ),
    "check_arrival_lag": (
        "table_name = 'prescriptions'",
        ("prescriptions", JUNE, 6, 3, 1, 2, 100, 100),
        ("prescriptions", JULY, 1, 1, 0, 3, 3, 3),
    ),
    "extract_entities": (
        "note_id > 'N1'",
        ("N2", "Alfa", "", "", None, None, None),
        ("N3", "", "Rivalo Duo", "", "Q3", 12, 6),
        ("N4", "", "", "", None, None, None),
    ),
    "find_resent_rows": ("true", ("prescriptions", "3", "2", "a", 3)),
    "suggest_label_aliases": (
        "true",
        ("country", "denmrk", 1, "Denmark"),
        ("product", "beta-max", 1, "BetaMax"),
    ),
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_hand_computed_rows(spark, source_dir, name):
    condition, *expected_rows = EXPECTED[name]
    assert_same_rows(
        collect_sorted_tuples(JOBS[name](spark, source_dir).filter(condition)),
        expected_rows,
    )


def test_recall_and_ndcg(spark, source_dir, output_dir):
    judged, unjudged = sorted(
        search.search_relevance(spark, source_dir, output_dir).collect()
    )
    ideal_dcg = 3 + 2 / math.log2(3)
    rank1_ndcg = pytest.approx(3 / ideal_dcg)
    rank2_ndcg = pytest.approx(3 / math.log2(3) / ideal_dcg)
    assert judged[:11] == (
        1,
        2,
        "N1,N2",
        0.5,
        rank2_ndcg,
        "N3,N2",
        0.5,
        rank2_ndcg,
        "N2,N1,N3",
        0.5,
        rank1_ndcg,
    )
    assert unjudged[:11] == (
        2,
        0,
        "N2,N3",
        None,
        None,
        "",
        None,
        None,
        "N2,N3",
        None,
        None,
    )
    semantic_hits = (
        search.semantic_search(spark, source_dir).filter("search_id = 1").collect()
    )
    assert judged.semantic_ids.split(",") == [
        row.note_id for row in sorted(semantic_hits)
    ]
    stored_df = Lake(spark, output_dir)["app.search_methods"].read()
    means_by_method = {row[0]: row[1:] for row in stored_df.collect()}
    assert (
        means_by_method["hybrid"] == (0.5, rank1_ndcg)
        and means_by_method["semantic"][0] == 0.5
    )
