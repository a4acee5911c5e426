"""Tests for the outputs and rerun behaviour of the ingestion, curation and data quality jobs."""

from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldlens.errors import ReconciliationError, SchemaError
from fieldlens.operators.rules import RowRule, with_reasons
from fieldlens.plans import answers, curation, layers, quality
from fieldlens.plans.commercial import Commercial
from fieldlens.plans.curation import cleansing, star
from fieldlens.sources.lake import Lake
from fieldlens.sources.schemas import CORE_TABLES
from fieldlens.sources.tables import SourceReader
from tests.awkward import make_edge_case_tables
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    query,
    stop_before_publishing,
    collect_sorted_tuples,
    write_sources,
)


def test_raw_layer_matches_source_and_is_unchanged_by_schema_error(
    spark, tmp_path, output_dir
):
    source_dir = write_sources(tmp_path, **make_edge_case_tables())
    for _ in range(2):
        counts = [
            row.row_count
            for row in layers.load_raw_layer(spark, source_dir, output_dir).collect()
        ]
        assert counts == sorted(counts, reverse=True)
    expected = {
        table: collect_sorted_tuples(SourceReader(spark, source_dir)[table])
        for table in CORE_TABLES
    }

    write_sources(tmp_path)
    pq.write_table(pa.table({"note_id": [1]}), tmp_path / "field_notes.parquet")
    for job in (layers.load_raw_layer, layers.refresh_all_layers):
        with pytest.raises(SchemaError, match="field_notes.note_id is bigint"):
            job(spark, source_dir, output_dir)
    assert {
        t: collect_sorted_tuples(Lake(spark, output_dir)[f"raw.{t}"].read())
        for t in CORE_TABLES
    } == expected
    assert {"raw", "analytics", "app"} <= {
        path.name for path in Path(output_dir).iterdir()
    }


def test_refresh_resumes_after_crash_and_restarts_on_config_change(
    spark, awkward_dir, output_dir
):
    lake = Lake(spark, output_dir)
    with stop_before_publishing("app/briefs"), pytest.raises(SimulatedCrash):
        layers.refresh_all_layers(spark, awkward_dir, output_dir)
    assert not lake["app.briefs"].exists()
    curated_files = lake["analytics.prescriptions"].read().inputFiles()

    counts_df = layers.refresh_all_layers(spark, awkward_dir, output_dir)
    assert_matches_sql(layers.refresh_all_layers, counts_df, awkward_dir)
    assert lake["analytics.prescriptions"].read().inputFiles() == curated_files
    assert_matches_sql(
        answers.pre_call_brief, lake["app.briefs"].read().drop("bucket"), awkward_dir
    )
    assert_matches_sql(
        quality.quality_scorecard, lake["app.quality_scorecard"].read(), awkward_dir
    )

    layers.refresh_all_layers(spark, awkward_dir, output_dir, role="analyst")
    assert collect_sorted_tuples(
        lake["app.briefs"].read().select("hcp_name").distinct()
    ) == [(None,)]


def test_star_schema_preserves_raw_labels_flags_and_all_rows(
    spark, awkward_dir, small_dir, output_dir
):
    curation.curate_star_schema(spark, small_dir, output_dir)
    curation.curate_star_schema(spark, awkward_dir, output_dir)
    lake = Lake(spark, output_dir)
    source_df = SourceReader(spark, awkward_dir)["prescriptions"]
    valid_df = (
        lake["analytics.prescriptions"].read().withColumn("product", col("raw_product"))
    )
    combined_df = valid_df.unionByName(
        lake["quarantine.prescriptions"].read(), allowMissingColumns=True
    )
    assert collect_sorted_tuples(
        combined_df, *source_df.columns
    ) == collect_sorted_tuples(source_df)
    flagged_df = lake["analytics.territories"].read().filter("penetration_invalid")
    assert collect_sorted_tuples(flagged_df, "territory_id", "market_penetration") == [
        ("T2", None),
        ("T5", None),
    ]
    expected = query(
        awkward_dir,
        """
        SELECT hcp_id, p.country, hcp_tier, coalesce(master_tier <> targeting_tier, false)
        FROM profiles p JOIN prescribers USING (hcp_id)
        """,
    )
    prescribers_df = lake["analytics.prescribers"].read()
    assert_same_rows(
        collect_sorted_tuples(
            prescribers_df, "hcp_id", "raw_country", "raw_master_tier", "tier_conflict"
        ),
        [row.values() for row in expected],
    )


@pytest.mark.parametrize(
    ("module", "job"),
    [
        (star, curation.curate_star_schema),
        (cleansing, curation.quarantine_bad_rows),
    ],
)
def test_row_loss_blocks_publishing(
    spark, awkward_dir, output_dir, monkeypatch, module, job
):
    def drop_row_and_apply_rules(df, *rules):
        return with_reasons(df.filter(df[0] != "RX_7"), *rules)

    monkeypatch.setattr(module, "with_reasons", drop_row_and_apply_rules)
    with pytest.raises(ReconciliationError):
        job(spark, awkward_dir, output_dir)
    assert not list(Path(output_dir).rglob("_versions"))


def test_unexplained_row_loss_raises_reconciliation_error(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(
        Commercial, "usable_notes", property(lambda self: self["field_notes"].limit(1))
    )
    with pytest.raises(ReconciliationError, match="field_notes"):
        quality.quality_before_after(spark, awkward_dir)


def test_golden_record_source_precedence_is_configurable(spark, awkward_dir):
    conflicts_df = curation.golden_record(
        spark, awkward_dir, ["master", "targeting"]
    ).filter("tier_conflict")
    assert collect_sorted_tuples(
        conflicts_df.selectExpr("tier = master_tier", "tier_source").distinct()
    ) == [(True, "master")]
    with pytest.raises(ValueError, match="precedence"):
        curation.golden_record(spark, awkward_dir, ["rumour"])


@pytest.mark.parametrize("source", ["medium_dir", "awkward_dir", "empty_dir"])
def test_lineage_records_status_and_source_location_per_raw_row(spark, request, source):
    source_dir = request.getfixturevalue(source)
    lineage = curation.record_lineage(spark, source_dir).collect()
    expected = query(
        source_dir,
        """
        SELECT m.hcp_id, 'hcp_master', row_number() OVER (
                PARTITION BY m.hcp_id ORDER BY m.onboarded_date, m.hcp_full_name, m.email,
                    m.specialty, m.country, m.territory_id, m.hcp_tier
            ) AS copy_no,
            CASE WHEN copy_no = 1 THEN 'used' WHEN m IS NOT DISTINCT FROM p THEN 'duplicate'
                ELSE 'superseded' END,
            copy_no = 1 AND targeting_tier IS NULL AND master_tier IS NOT NULL
        FROM hcp_master m
        JOIN profiles p ON p.hcp_id = m.hcp_id
        JOIN prescribers r ON r.hcp_id = m.hcp_id
        UNION ALL
        SELECT hcp_id, 'hcp_targeting', 1, 'used', targeting_tier IS NOT NULL FROM targeting
        """,
    )
    assert_same_rows([row[:5] for row in lineage], [row.values() for row in expected])
    assert len({(row.source_file, row.source_row) for row in lineage}) == len(lineage)
    source_files = {row.source_file for row in lineage}
    hcp_ids_by_file = {
        file: pq.read_table(unquote(urlparse(file).path))["hcp_id"].to_pylist()
        for file in source_files
    }
    assert all(
        hcp_ids_by_file[row.source_file][row.source_row] == row.hcp_id
        for row in lineage
    )


def test_scorecard_applies_custom_rules_and_thresholds(spark, tmp_path, output_dir):
    rows = [{"prescription_id": str(n), "quantity": n} for n in range(10)]
    quantity_rules = [
        RowRule(name, col("quantity") > 6) for name in ("strict", "lenient")
    ]
    quality.quality_scorecard(
        spark,
        write_sources(tmp_path, prescriptions=rows),
        output_dir,
        rules=lambda _: {"prescriptions": quantity_rules},
        thresholds={"lenient": 0.3},
    )
    assert collect_sorted_tuples(
        Lake(spark, output_dir)["app.quality_scorecard"].read()
    ) == [
        ("prescriptions", "lenient", 10, 3, 0.3, True),
        ("prescriptions", "strict", 10, 3, 0.3, False),
    ]


def test_quality_monitor_writes_history_and_alerts_idempotently(
    spark, small_dir, output_dir
):
    for _ in range(2):
        history_df = quality.quality_monitor(spark, small_dir, output_dir)
    lake = Lake(spark, output_dir)
    assert_matches_sql(
        quality.quality_monitor, lake["app.quality_history"].read(), small_dir
    )
    assert (
        collect_sorted_tuples(lake["app.quality_alerts"].read())
        == collect_sorted_tuples(history_df.filter("breach"))
        != []
    )


def test_dashboard_totals_reconcile_across_tables(spark, awkward_dir, output_dir):
    summary_df = layers.refresh_dashboard(spark, awkward_dir, output_dir)
    lake = Lake(spark, output_dir)
    sources = SourceReader(spark, awkward_dir)
    volume, n_accepted = summary_df.agg(
        F.sum("volume"), F.sum("n_prescriptions")
    ).first()
    assert collect_sorted_tuples(
        lake["app.volume_by_product_and_tier"].read().agg(F.sum("volume"))
    ) == [(volume,)]
    counts_by_table = {
        table: counts for table, *counts in lake["app.row_acceptance"].read().collect()
    }
    assert {t: sum(counts) for t, counts in counts_by_table.items()} == {
        t: sources[t].count() for t in CORE_TABLES
    }
    assert counts_by_table["prescriptions"][0] == n_accepted
