"""Regression tests for the physical plan properties that let jobs scale to large inputs."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from fieldlens.jobs import JOBS
from fieldlens.operators.semantic import Request
from fieldlens.plans import answers, curation, metrics, notes, search
from fieldlens.plans.answers.briefs import find_brief
from fieldlens.sources.lake import Lake
from tests.support import (
    assert_matches_sql,
    query,
    count_rows_per_file,
    rows_per_task,
    session_settings,
    shuffled_rows,
    collect_sorted_tuples,
    write_sources,
)

FACT_SPLITTING_JOBS = [
    "curate_star_schema",
    "quarantine_bad_rows",
    "retry_quarantined",
    "stream_curate_prescriptions",
]


def explain_plan(df, mode="simple"):
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), mode)


def collect_job_plans(job, *args, mode="simple"):
    """Run a job and return the query plan of each Parquet write, followed by that of its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_plan_and_write(writer, path):
        plans.append(explain_plan(writer._df, mode))
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", record_plan_and_write):
        result_df = job(*args)
    return [*plans, explain_plan(result_df, mode)]


def measure_max_shuffle_rows(spark, job_name, source_dir, **options):
    """Return a job's maximum shuffle row count per stage under a 20 KB broadcast threshold."""
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "20k"}
    with session_settings(spark, broadcast_conf), shuffled_rows(spark) as counts:
        JOBS[job_name](spark, source_dir, **options).collect()
    return max(counts)


def test_declining_prescribers_pushes_down_date_filter_and_prunes_columns(
    spark, small_dir
):
    plan = collect_job_plans(
        answers.declining_prescribers_with_notes, spark, small_dir, mode="formatted"
    )[0]
    assert "GreaterThanOrEqual(prescription_date,2026-01-02)" in plan
    assert (
        "ReadSchema: struct<hcp_id:string,prescription_date:date,quantity:int>" in plan
    )


def test_metric_rollup_scans_only_required_tables(spark, small_dir):
    files = metrics.metric_rollup(spark, small_dir).inputFiles()
    scanned_tables = {
        file.rpartition("/")[2].removesuffix(".parquet") for file in files
    }
    assert scanned_tables == {"prescriptions", "hcp_master", "territory_performance"}


@pytest.mark.parametrize("job", [notes.tag_themes, notes.extract_entities])
def test_tagging_tokenises_once_without_joins_or_aggregations(spark, small_dir, job):
    plan = explain_plan(job(spark, small_dir))
    assert plan.count("javaLetterOrDigit") == 1 and not re.search(
        "Join|Aggregate", plan
    )


def test_stored_table_queries_use_pushdown_and_partition_pruning(
    spark, small_dir, output_dir
):
    search.build_note_index(spark, small_dir, output_dir)
    plan = explain_plan(
        search.keyword_search(spark, small_dir, index_dir=output_dir), "formatted"
    )
    assert re.search(r"PushedFilters: \[.*In\(term, ", plan)
    curation.curate_star_schema(spark, small_dir, output_dir)
    request = Request(["volume"], filters={"month": "2026-05-01", "product": "Alfa"})
    plan = explain_plan(
        metrics.metric_query(spark, small_dir, request, output_dir), "formatted"
    )
    assert (
        re.search(r"PartitionFilters: \[.*2026-05-01", plan)
        and "EqualTo(product,Alfa)" in plan
    )
    answers.pre_call_brief(spark, small_dir, output_dir)
    plan = explain_plan(
        find_brief(Lake(spark, output_dir), "HCP_00000042"), "formatted"
    )
    assert re.search(r"PartitionFilters: \[.*\(bucket#\d+ = \d+\)", plan)


@pytest.mark.parametrize("name", FACT_SPLITTING_JOBS)
def test_facts_are_split_in_a_single_write_without_caching(spark, small_dir, name):
    with mock.patch.object(type(spark.range(0)), "persist", side_effect=AssertionError):
        plans = collect_job_plans(JOBS[name], spark, small_dir)
    assert sum("THEN unknown_hcp" in plan for plan in plans) == 1


def test_declining_prescribers_shuffles_only_cohort_notes(spark, medium_dir):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        cohort_df = answers.declining_prescribers_with_notes(spark, medium_dir)
        with shuffled_rows(spark) as counts:
            n_rows = len(cohort_df.collect())
    assert 0 < max(counts) <= n_rows


@pytest.mark.parametrize(
    ("name", "share"), [("validate_semantic_model", 0.1), ("answer_questions", 0.3)]
)
def test_facts_are_aggregated_before_joins(spark, medium_dir, name, share):
    n_facts = spark.read.parquet(f"{medium_dir}/prescriptions.parquet").count()
    assert measure_max_shuffle_rows(spark, name, medium_dir) < share * n_facts


def test_filtered_search_shuffles_only_matching_postings(
    spark, medium_dir, tmp_path, output_dir
):
    search.build_note_index(spark, medium_dir, output_dir)
    (top_hcp,) = query(medium_dir, "SELECT mode(hcp_id) AS hcp_id FROM field_notes")
    hcp_notes = query(
        medium_dir, f"FROM field_notes WHERE hcp_id = '{top_hcp['hcp_id']}'"
    )
    searches = [{"search_id": 1, "query_text": "the", **top_hcp}]
    source_dir = write_sources(tmp_path, saved_searches=searches)
    n_shuffled = measure_max_shuffle_rows(
        spark, "filtered_search", source_dir, index_dir=output_dir
    )
    assert 0 < n_shuffled <= len(hcp_notes)


def test_semantic_search_refits_only_when_notes_change(
    spark, small_dir, awkward_dir, output_dir
):
    def run_search(source_dir):
        hits = collect_sorted_tuples(
            search.semantic_search(spark, source_dir, output_dir)
        )
        return hits, Lake(spark, output_dir)["analytics.note_embeddings"].current()

    first_run = run_search(small_dir)
    assert (
        run_search(small_dir) == first_run
        and run_search(awkward_dir)[1] != first_run[1]
    )


def test_postings_are_sorted_in_small_partitions(spark, tmp_path, output_dir):
    synthetic_notes = [
        {"note_id": f"N{n}", "note_text": f"a b c d word{n}"} for n in range(4_000)
    ]
    source_dir = write_sources(tmp_path, field_notes=synthetic_notes)
    with rows_per_task(spark, 500):
        postings_df = search.build_note_index(spark, source_dir, output_dir)
    assert (
        max(count_rows_per_file(f"{output_dir}/analytics/note_index_postings")) < 1_000
    )
    assert_matches_sql(search.build_note_index, postings_df, source_dir)
