"""Test that bulk request results match per-request results. The questions are synthetic."""

import random
from collections import Counter
from datetime import datetime, timedelta
from unittest import mock

import pytest

from fieldlens.operators import bulk_requests, leaders
from fieldlens.operators.phrases import Glossary
from fieldlens.plans import answers
from tests.awkward import ALIASES, GLOSSARY
from tests.support import days_ago, logged_stages, collect_sorted_tuples, write_sources


@pytest.mark.parametrize("n_heats", [1, 5])
def test_top_n_matches_brute_force_with_ties_nulls_and_negatives(spark, n_heats):
    rng = random.Random(1)
    amounts = [
        (
            n % 2,
            f"o{rng.randrange(40)}",
            rng.choice(["a", "é", None]),
            rng.randrange(12),
        )
        + (rng.randint(-3, 3), rng.choice([1, None]))
        for n in range(600)
    ]
    day_ranges = [(None, 5), (None, 20), (3, 4), (6, 11), (7, 2), (15, 20)]
    periods = [
        (f"{g}{m}{r}", g, m, *r) for g in range(3) for m in range(2) for r in day_ranges
    ]
    expected = set()
    for request, group, measure_index, start_exclusive, end_inclusive in periods:
        totals = Counter()
        for row_group, entity, kind, day, *values in amounts:
            if (
                row_group == group
                and (start_exclusive is None or start_exclusive < day)
                and day <= end_inclusive
            ):
                totals[entity, kind] += values[measure_index] or 0
        top_keys = sorted(totals, key=lambda key: (-totals[key], key[0], key[1] or ""))[
            :4
        ]
        expected |= {
            (request, rank, *key, totals[key]) for rank, key in enumerate(top_keys, 1)
        }
    actual_df = leaders.period_leaders(
        spark.createDataFrame(amounts, ["contest", "who", "kind", "day", "x", "y"]),
        spark.createDataFrame(
            periods, ["request", "contest", "part", "before", "through"]
        ),
        ["who", "kind"],
        ["x", "y"],
        4,
        n_heats,
    )
    assert (
        set(
            collect_sorted_tuples(actual_df, "request", "place", "who", "kind", "total")
        )
        == expected
    )


def test_rankings_avoid_cross_join_of_requests_and_prescribers(spark, tmp_path):
    n_prescribers, n_days = 3_000, 100
    questions = [
        {
            "question_id": n,
            "asked_at": datetime(2026, 6, 30) - timedelta(n),
            "question_text": "Rank accounts on units",
        }
        for n in range(n_days)
    ]
    sales = [
        {
            "hcp_id": f"H{n}",
            "quantity": n // 2 + 1,
            "prescription_date": days_ago(n % 150),
        }
        for n in range(n_prescribers)
    ]
    master = [{"hcp_id": sale["hcp_id"]} for sale in sales]
    source_dir = write_sources(
        tmp_path,
        hcp_master=master,
        prescriptions=sales,
        rep_questions=questions,
        glossary=GLOSSARY,
        label_aliases=ALIASES,
    )
    with logged_stages(spark) as stages:
        replies = answers.compose_answer_text(spark, source_dir, top=3).collect()
    assert len(replies) == n_days
    sales.sort(key=lambda sale: (-sale["quantity"], sale["hcp_id"]))
    for reply in replies:
        sales_to_date = [
            sale
            for sale in sales
            if sale["prescription_date"] <= days_ago(reply.question_id)
        ]
        expected_ranking = "; ".join(
            "{hcp_id} {quantity} units".format(**sale) for sale in sales_to_date[:3]
        )
        assert reply.answer_text.endswith(f": {expected_ranking}.")
    assert max(stage["most_rows"] for stage in stages) < n_prescribers * n_days / 10


def test_prunes_candidates_before_top_n_ranking(spark, tmp_path, without_broadcasts):
    sales = [
        {
            "hcp_id": f"H{n}",
            "quantity": n // 2 + 1,
            "prescription_date": days_ago(n % 3),
        }
        for n in range(600)
    ]
    # This specialty's only recent sale is from its lowest-volume prescriber, who must not be pruned.
    sales += [
        {
            "hcp_id": f"S{n}",
            "quantity": n + 1,
            "prescription_date": days_ago(50 * bool(n)),
        }
        for n in range(60)
    ]
    specialties = {"H": "Oncology", "S": "Surgery"}
    question_texts = [
        "Rank accounts on units",
        "Rank accounts on units in the last 2 days",
        "Rank surgery accounts on units in the last 9 days",
    ]
    source_dir = write_sources(
        tmp_path,
        hcp_master=[
            {**sale, "specialty": specialties[sale["hcp_id"][0]]} for sale in sales
        ],
        prescriptions=sales,
        rep_questions=[
            {"question_id": n, "question_text": text}
            for n, text in enumerate(question_texts)
        ],
        glossary=GLOSSARY,
    )
    candidate_counts = []

    def spy_period_leaders(amounts, *args):
        candidate_counts.append(amounts.select("hcp_id").distinct().count())
        return leaders.period_leaders(amounts, *args)

    with mock.patch.object(bulk_requests, "period_leaders", spy_period_leaders):
        translated = answers.translate_questions(spark, source_dir, top=3)
    expected_rankings = [
        {"H598": 300, "H599": 300, "H596": 299},
        {"H598": 300, "H597": 299, "H594": 298},
        {"S0": 1},
    ]
    assert Counter(
        collect_sorted_tuples(translated, "question_id", "cell", "value")
    ) == Counter(
        (n, f'{{"hcp_id":"{hcp_id}"}}', units)
        for n, ranking in enumerate(expected_rankings)
        for hcp_id, units in ranking.items()
    )
    assert max(candidate_counts) < len(sales) / 3


def test_duplicate_questions_are_parsed_once_and_answered_per_day_and_prescriber(
    spark, tmp_path
):
    question_params = [("often", age_days) for age_days in range(40)] + [
        ("seldom", age_days) for age_days in (0, 7, 48)
    ]
    sales = [
        {
            "hcp_id": hcp_id,
            "quantity": age_days + len(hcp_id),
            "prescription_date": days_ago(age_days),
        }
        for hcp_id in ("often", "seldom", "never")
        for age_days in range(50)
    ]
    questions = [
        {
            "question_id": n,
            "hcp_id": hcp_id,
            "asked_at": datetime(2026, 6, 30) - timedelta(age_days),
            "question_text": "Units in the last 5 days" + "?" * n,
        }
        for n, (hcp_id, age_days) in enumerate(question_params)
    ]
    source_dir = write_sources(
        tmp_path,
        hcp_master=sales,
        prescriptions=sales,
        rep_questions=questions,
        glossary=GLOSSARY,
    )
    parsed_row_counts = []
    original_with_matches = Glossary.with_matches

    def spy_with_matches(glossary, df, *args):
        parsed_row_counts.append(df.count())
        return original_with_matches(glossary, df, *args)

    with mock.patch.object(Glossary, "with_matches", spy_with_matches):
        translated = answers.translate_questions(spark, source_dir)
    assert Counter(
        collect_sorted_tuples(translated, "question_id", "value")
    ) == Counter(
        (n, sum(day + len(hcp_id) for day in range(age_days, min(age_days + 5, 50))))
        for n, (hcp_id, age_days) in enumerate(question_params)
    )
    assert set(parsed_row_counts) == {1}
