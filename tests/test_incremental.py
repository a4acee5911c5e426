"""Test that incremental batch jobs match a full rebuild after reruns and crashes."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from fieldlens.errors import ReconciliationError
from fieldlens.plans import incremental
from fieldlens.plans.incremental.history import assert_no_overlapping_versions
from fieldlens.sources.lake import Lake
from tests.awkward import ALIASES, HOT_KEY, make_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    query,
    make_records,
    stop_before_publishing,
    collect_sorted_tuples,
    write_sources,
)


def test_merge_is_incremental_and_idempotent(spark, tmp_path, awkward_dir, output_dir):
    tables = make_edge_case_tables()
    lake = Lake(spark, output_dir)
    for start in (0, 1):
        batch_dir = write_sources(
            tmp_path / str(start),
            **tables | {"hcp_changes": tables["hcp_changes"][start::2]},
        )
        merged = incremental.merge_master_changes(spark, batch_dir, output_dir)
    assert_matches_sql(incremental.merge_master_changes, merged, awkward_dir)
    assert collect_sorted_tuples(
        incremental.merge_master_changes(spark, awkward_dir, output_dir)
    ) == collect_sorted_tuples(merged)

    invalid_changes = query(
        awkward_dir,
        """
        SELECT DISTINCT change_id FROM hcp_changes
        WHERE hcp_id IS NULL OR coalesce(change_type, '') NOT IN ('upsert', 'delete')
        """,
    )
    quarantined = lake["quarantine.master_changes"].read().filter("reasons <> ''")
    assert sorted(row.change_id for row in quarantined.collect()) == sorted(
        row["change_id"] for row in invalid_changes
    )


def test_crashed_merge_preserves_previous_master(spark, awkward_dir, output_dir):
    with stop_before_publishing("analytics/master", after=1), pytest.raises(
        SimulatedCrash
    ):
        incremental.merge_master_changes(spark, awkward_dir, output_dir)
    master = Lake(spark, output_dir)["analytics.master"].read()
    assert collect_sorted_tuples(master, "last_change_id") == [(None,)] * len(
        query(awkward_dir, "FROM profiles")
    )


def test_retry_releases_quarantined_rows_exactly_once_after_crash(
    spark, awkward_dir, output_dir
):
    with stop_before_publishing(
        "quarantine/waiting_prescriptions", after=1
    ), pytest.raises(SimulatedCrash):
        incremental.retry_quarantined(spark, awkward_dir, output_dir)
    for _ in range(2):
        outcomes = incremental.retry_quarantined(spark, awkward_dir, output_dir)
        assert_matches_sql(incremental.retry_quarantined, outcomes, awkward_dir)
    lake = Lake(spark, output_dir)
    accepted = collect_sorted_tuples(
        lake["analytics.linked_prescriptions"].read(), "prescription_id"
    )
    quarantined = collect_sorted_tuples(
        lake["quarantine.waiting_prescriptions"].read(), "prescription_id"
    )
    released = collect_sorted_tuples(
        outcomes.filter("outcome = 'released'"), "prescription_id"
    )
    assert released and len(accepted) == len(query(awkward_dir, "FROM accepted")) + len(
        released
    )
    assert sorted(accepted + quarantined) == sorted(
        (r["prescription_id"],) for r in make_edge_case_tables()["prescriptions"]
    )


def test_refresh_does_not_double_count_after_crash_or_rerun(
    spark, awkward_dir, output_dir
):
    with stop_before_publishing("analytics/monthly_volume", after=1), pytest.raises(
        SimulatedCrash
    ):
        incremental.refresh_late_months(spark, awkward_dir, output_dir)
    for _ in range(2):
        volumes = incremental.refresh_late_months(spark, awkward_dir, output_dir)
        assert_matches_sql(incremental.refresh_late_months, volumes, awkward_dir)


def test_late_prescription_rewrites_only_its_month_partition(
    spark, awkward_dir, tmp_path, output_dir
):
    files_before = set(
        incremental.refresh_late_months(spark, awkward_dir, output_dir).inputFiles()
    )
    tables = make_edge_case_tables()
    late_record = {
        "prescription_date": date(2026, 1, 9),
        "received_at": datetime(2026, 9, 1),
        "quantity": 4,
    }
    tables["prescriptions"].append(
        {"prescription_id": "late", "hcp_id": HOT_KEY, **late_record}
    )
    volumes = incremental.refresh_late_months(
        spark, write_sources(tmp_path, **tables), output_dir
    )
    assert collect_sorted_tuples(
        volumes.filter("added_volume > 0"), "hcp_id", "added_volume"
    ) == [(HOT_KEY, 4)]
    assert set(collect_sorted_tuples(volumes.filter("month_rewritten"), "month")) == {
        (date(2026, 1, 1),)
    }
    changed_files = files_before ^ set(volumes.inputFiles())
    assert changed_files and all("month=2026-01-01" in file for file in changed_files)


@pytest.mark.parametrize("moment", [datetime(2026, 5, 1), datetime(2026, 7, 1)])
def test_late_rows_at_high_watermark_are_counted_once(
    spark, tmp_path, output_dir, moment
):
    days = [date(2026, 1, 9), date(2026, 2, 9), date(2026, 1, 10), date(2026, 3, 1)]
    rows = make_records(
        "prescription_id hcp_id prescription_date quantity received_at",
        *[(str(n), HOT_KEY, day, 10**n, moment) for n, day in enumerate(days)],
    )
    for n_rows, expected in [(2, [1, 10]), (3, [101, 10]), (4, [101, 10, 1000])]:
        source_dir = write_sources(
            tmp_path / str(n_rows),
            hcp_master=[{"hcp_id": HOT_KEY}],
            prescriptions=rows[:n_rows],
        )
        volumes = incremental.refresh_late_months(spark, source_dir, output_dir)
        assert [row.volume for row in volumes.orderBy("month").collect()] == expected


def test_history_attributes_volume_to_version_valid_at_start_of_day(
    spark, tmp_path, output_dir
):
    updated_at = datetime(2026, 4, 2, 12)
    deleted_at = datetime(2026, 4, 4)
    reinserted_at = datetime(2026, 4, 5, 0, 1)
    source_dir = write_sources(
        tmp_path,
        hcp_master=[{"hcp_id": HOT_KEY, "territory_id": "T1", "hcp_tier": "A"}] * 2,
        label_aliases=ALIASES,
        hcp_changes=make_records(
            "change_id hcp_id change_type territory_id changed_at",
            *[
                (1, HOT_KEY, "upsert", "outvoted", updated_at),
                (2, HOT_KEY, "upsert", "T2", updated_at),
            ]
            * 2,
            *[
                (3, HOT_KEY, "delete", None, deleted_at),
                (4, HOT_KEY, "upsert", "T3", reinserted_at),
            ],
            (5, HOT_KEY, "rename", "invalid", reinserted_at),
        ),
        prescriptions=make_records(
            "prescription_id hcp_id prescription_date quantity",
            *[(str(day), HOT_KEY, date(2026, 4, day), 10**day) for day in range(1, 7)],
        ),
    )
    history = incremental.prescriber_history(spark, source_dir, output_dir)
    assert collect_sorted_tuples(history) == [
        (HOT_KEY, 1, None, None, updated_at, "T1", "Tier 1", 2, 110),
        (HOT_KEY, 2, 2, updated_at, deleted_at, "T2", None, 1, 1_000),
        (HOT_KEY, 3, 4, reinserted_at, None, "T3", None, 1, 1_000_000),
    ]
    with pytest.raises(ReconciliationError, match="overlap"):
        assert_no_overlapping_versions(
            history.withColumn("valid_to", expr("valid_to + INTERVAL 1 SECOND"))
        )
