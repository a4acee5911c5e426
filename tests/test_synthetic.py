"""Synthetic tables have the expected keys, values and defect rates, and are reproducible by seed."""

import math
import re
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import contains

from fieldlens.plans import curation, notes, synthetic
from fieldlens.plans.commercial import AS_OF
from fieldlens.plans.synthetic import vocabulary
from fieldlens.plans.synthetic.demo import write_demo_sources
from fieldlens.plans.synthetic.generators import TableGenerator
from fieldlens.plans.synthetic.jobs import get_synthetic_lake
from fieldlens.sources.schemas import SCHEMAS
from fieldlens.sources.tables import SourceReader
from tests.awkward import make_edge_case_tables
from tests.support import days_ago, query, collect_sorted_tuples, write_sources


def assert_rate(outcomes, expected_rate):
    outcomes = list(outcomes)
    stddev = math.sqrt(len(outcomes) * expected_rate * (1 - expected_rate))
    assert abs(sum(outcomes) - len(outcomes) * expected_rate) <= 5 * stddev + 2


def assert_uniform(values, choices):
    counts, choices = Counter(values), list(choices)
    assert counts.keys() <= set(choices)
    expected = counts.total() / len(choices)
    assert all(
        abs(counts[choice] - expected) <= 5 * math.sqrt(expected) + 3
        for choice in choices
    )


def columns(df):
    return df.toArrow().to_pydict()


def test_prescribers(spark, large_dir):
    prescribers_df = synthetic.gen_prescribers(spark, large_dir)
    count = len(query(large_dir, "SELECT hcp_id FROM profiles"))
    hcp_numbers = [*range(count), *range(500)]
    assert collect_sorted_tuples(prescribers_df, "hcp_id", "email") == sorted(
        (f"HCP_{k:08d}", f"hcp{k}@clinic.example") for k in hcp_numbers
    )
    data = columns(prescribers_df.distinct())
    assert len(data["hcp_id"]) == count
    assert_rate((name is None for name in data["hcp_full_name"]), 0.02)
    assert_uniform(filter(None, data["hcp_full_name"]), vocabulary.NAMES)
    assert_uniform(data["specialty"], vocabulary.SPECIALTIES)
    countries = "Denmark denmark DK Danmark Sweden sweden SE Norway norway NO Finland FI".split()
    tiers = ["A", "Tier 1", "tier1", "1", "B", "Tier 2", "tier2", "2", "C", "Tier 3"]
    pairs = [(country, tier) for country in countries for tier in tiers]
    assert_uniform(zip(data["country"], data["hcp_tier"]), pairs)
    assert_uniform(data["territory_id"], (f"TERR_{n:03d}" for n in range(1, 201)))
    assert_uniform(data["onboarded_date"], map(days_ago, range(1801)))


def test_targeting(spark, large_dir):
    data = columns(synthetic.gen_targeting(spark, large_dir))
    assert sorted(data["hcp_id"]) == [
        f"HCP_{k:08d}" for k in range(len(data["hcp_id"]))
    ]
    assert_uniform(data["priority"], ["High", "Medium", "Low", "HIGH", "med", "LOW"])
    assert_uniform(data["hcp_tier"], ["Tier 1", "Tier 2", "Tier 3"])
    assert_uniform(data["digital_engagement_score"], range(101))
    flags = zip(data["high_priority_obesity"], data["high_priority_diabetes"])
    assert_uniform(flags, [(a, b) for a in (False, True) for b in (False, True)])


def test_prescriptions(spark, medium_dir):
    data = columns(synthetic.gen_prescriptions(spark, medium_dir))
    (row_counts,) = query(
        medium_dir,
        "SELECT count(*) AS n, (SELECT count(*) FROM profiles) AS h FROM prescriptions",
    )
    assert sorted(data["prescription_id"]) == [
        f"RX_{k:010d}" for k in range(row_counts["n"])
    ]
    assert_rate((hcp is None for hcp in data["hcp_id"]), 0.02)
    hcp_numbers = [int(hcp.removeprefix("HCP_")) for hcp in data["hcp_id"] if hcp]
    assert_rate((90_000_000 <= number <= 99_999_999 for number in hcp_numbers), 0.03)
    assert_uniform(
        (number for number in hcp_numbers if number < 90_000_000),
        range(row_counts["h"]),
    )
    spellings = set(data["product"])
    assert (len(spellings), len({spelling.lower() for spelling in spellings})) == (
        10,
        8,
    )
    assert_uniform(data["product"], spellings)
    assert_uniform(data["prescription_date"], map(days_ago, range(731)))
    assert_rate((quantity < 0 for quantity in data["quantity"]), 0.01)
    assert_uniform(
        (quantity for quantity in data["quantity"] if quantity < 0), range(-5, 0)
    )
    assert_uniform(
        (quantity for quantity in data["quantity"] if quantity >= 0), range(1, 61)
    )
    assert_uniform((int(copay) for copay in data["copay_amount"]), range(20, 401))
    assert_uniform(
        (int(copay * 100) % 100 for copay in data["copay_amount"]), range(100)
    )


def test_orphan_ids_do_not_collide_at_large_prescriber_counts(spark):
    data = columns(TableGenerator(spark, 1, AS_OF).prescriptions(5_000, 2_000_000_000))
    assert_rate((int(hcp[4:]) >= 2_000_000_000 for hcp in data["hcp_id"] if hcp), 0.03)


@pytest.mark.parametrize("source", ["medium_dir", "awkward_dir"])
def test_notes_contain_prescriber_name(spark, request, source):
    source_dir = request.getfixturevalue(source)
    data = columns(synthetic.gen_notes(spark, source_dir))
    names = {
        row["hcp_id"]: row["hcp_full_name"]
        for row in query(source_dir, "FROM profiles")
    }
    count = len(query(source_dir, "SELECT note_id FROM field_notes"))
    assert sorted(data["note_id"]) == [f"NOTE_{k:09d}" for k in range(count)]
    assert_rate((hcp is None for hcp in data["hcp_id"]), 0.03)
    assert_uniform((hcp for hcp in data["hcp_id"] if hcp is not None), names)
    assert_rate((text is None for text in data["note_text"]), 0.02)
    assert_uniform(data["doc_type"], vocabulary.NOTE_TYPES)
    assert_uniform(data["region"], vocabulary.REGIONS)
    assert_uniform(data["note_date"], map(days_ago, range(541)))
    for hcp, text in zip(data["hcp_id"], data["note_text"]):
        if text is not None:
            assert ("the HCP" if names.get(hcp) is None else names[hcp]) in text
            assert len(set(re.findall(r"\d+ weeks", text))) <= 1


def test_raw_layer_builds_from_explicit_sizes_without_source(spark, output_dir):
    sizes = {"n_prescribers": 700, "n_prescriptions": 900, "n_notes": 300}
    for _ in range(2):
        counts_df = synthetic.build_raw_layer(
            spark, None, output_dir, **sizes, as_of=date(2025, 8, 9)
        )
        assert list(map(tuple, counts_df.collect())) == [
            ("HCP_MASTER", 1200),
            ("PRESCRIPTIONS", 900),
            ("HCP_TARGETING", 700),
            ("FIELD_NOTES", 300),
            ("TERRITORY_PERFORMANCE", 200),
        ]
    lake = get_synthetic_lake(spark, output_dir)
    data = columns(lake["raw.territory_performance"].read())
    assert sorted(data["territory_id"]) == [f"TERR_{n:03d}" for n in range(200)]
    assert set(data["report_quarter"]) == {date(2025, 7, 1)}
    allowed_values = {Decimal(n) / 100 for n in (*range(5, 86), *range(101, 141))}
    assert set(data["market_penetration"]) <= allowed_values
    assert_rate((share > 1 for share in data["market_penetration"]), 0.05)
    joined_df = (
        lake["raw.field_notes"].read().join(lake["raw.hcp_master"].read(), "hcp_id")
    )
    assert (
        joined_df.count()
        and joined_df.filter(~contains("note_text", "hcp_full_name")).isEmpty()
    )


def test_generation_is_deterministic_per_seed(spark, small_dir):
    baseline, same_seed, other_seed = (
        collect_sorted_tuples(synthetic.gen_notes(spark, small_dir, seed=s))
        for s in (1, 1, 2)
    )
    assert baseline == same_seed != other_seed


def test_injected_defects_are_flagged_and_other_values_unchanged(spark, medium_dir):
    source_by_id = {
        row["prescription_id"]: row for row in query(medium_dir, "FROM prescriptions")
    }
    known_hcp_ids = {row["hcp_id"] for row in query(medium_dir, "FROM hcp_master")}
    rows = synthetic.inject_defects(spark, medium_dir).collect()
    assert sorted(row.prescription_id for row in rows) == sorted(source_by_id)
    assert_rate((row.nulled for row in rows), 0.02)
    assert_rate((row.orphaned for row in rows if not row.nulled), 0.03)
    assert_rate((row.negated for row in rows), 0.01)
    assert_rate((row.drifted for row in rows), 0.2)
    for row in rows:
        original = source_by_id[row.prescription_id]
        if row.orphaned:
            assert (
                re.fullmatch(r"HCP_\d+", row.hcp_id) and row.hcp_id not in known_hcp_ids
            )
        else:
            assert row.hcp_id == (None if row.nulled else original["hcp_id"])
        assert (
            -5 <= row.quantity <= -1
            if row.negated
            else row.quantity == original["quantity"]
        )
        is_lowercased = row.drifted and original["product"] is not None
        assert row.product == (
            original["product"].lower() if is_lowercased else original["product"]
        )


def test_injected_defects_do_not_depend_on_row_order(spark, awkward_dir, tmp_path):
    reversed_dir = write_sources(
        tmp_path, **{t: rows[::-1] for t, rows in make_edge_case_tables().items()}
    )
    results = [
        collect_sorted_tuples(synthetic.inject_defects(spark, source_dir))
        for source_dir in (awkward_dir, reversed_dir)
    ]
    assert results[0] == results[1]


def test_label_drift_changes_spellings_but_not_golden_record(
    spark, awkward_dir, tmp_path
):
    drifted_rows = [
        row.asDict()
        for row in synthetic.inject_label_drift(spark, awkward_dir).collect()
    ]
    assert any(row not in query(awkward_dir, "FROM profiles") for row in drifted_rows)
    drifted_dir = write_sources(
        tmp_path, **make_edge_case_tables() | {"hcp_master": drifted_rows}
    )
    before_df, after_df = (
        curation.golden_record(spark, source_dir)
        for source_dir in (awkward_dir, drifted_dir)
    )
    assert collect_sorted_tuples(before_df) == collect_sorted_tuples(after_df)


def test_demo_sources_are_valid_and_glossary_covers_notes(spark, tmp_path):
    write_demo_sources(spark, str(tmp_path), 50, 500, 400, 30)
    sources = SourceReader(spark, str(tmp_path))
    sources.validate(*SCHEMAS)
    tagged_df = notes.tag_themes(spark, str(tmp_path))
    notes_with_text = collect_sorted_tuples(
        sources["field_notes"].dropna(subset="note_text"), "note_id"
    )
    assert collect_sorted_tuples(tagged_df, "note_id", "kind") == [
        (note_id, kind)
        for (note_id,) in notes_with_text
        for kind in ("action", "theme")
    ]
    assert tagged_df.select("concept").distinct().count() == 14 + 12
