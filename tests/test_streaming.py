"""Streaming jobs match their batch results regardless of batching, arrival order and restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from fieldlens import streaming
from fieldlens.plans import search
from fieldlens.sources.lake import Lake
from fieldlens.sources.tables import SourceReader
from fieldlens.streaming.note_index import open_live_index
from tests.awkward import make_edge_case_tables
from tests.support import (
    assert_matches_sql,
    days_ago,
    count_rows_per_file,
    rows_per_task,
    stop_before_publishing,
    write_sources,
    write_table,
)

# (job, input feed, table at which a crash leaves a micro-batch only partially published)
STREAMS = [
    (
        streaming.stream_curate_prescriptions,
        "prescriptions",
        "analytics/live_prescriptions",
    ),
    (streaming.stream_quality_alerts, "prescriptions", "app/daily_quality_alerts"),
    (streaming.stream_prescriber_trends, "prescriptions", "app/prescriber_trends"),
    (streaming.stream_master_upsert, "hcp_changes", "quarantine/live_master_changes"),
    (streaming.stream_note_index, "field_notes", "analytics/live_note_index_documents"),
]


def make_feed_writer(source_dir, feed, n_files):
    """Write the static tables and return a function that writes one file of the shuffled feed."""
    tables = make_edge_case_tables()
    write_sources(source_dir, skip=[feed], **tables)
    (source_dir / f"{feed}.parquet").mkdir()
    random.Random(4).shuffle(tables[feed])

    def write_feed_file(file_index):
        temp_path = source_dir / f"{feed}.parquet" / f"_{file_index}"
        write_table(temp_path, feed, tables[feed][file_index::n_files])
        # Backdate the mtime so each file appears a month older than the previous one.
        os.utime(temp_path, (time.time(), time.time() - file_index * 30 * 86_400))
        temp_path.rename(temp_path.with_name(f"{file_index}.parquet"))

    return write_feed_file


@pytest.mark.parametrize(("job", "feed", "last_table"), STREAMS)
def test_stream_recovers_from_mid_batch_crash(
    spark, tmp_path, output_dir, job, feed, last_table
):
    write_feed_file = make_feed_writer(tmp_path, feed, 3)
    source_dir = str(tmp_path)
    job(spark, source_dir, output_dir)
    write_feed_file(0)
    job(spark, source_dir, output_dir)
    write_feed_file(1)
    with stop_before_publishing(last_table), pytest.raises(StreamingQueryException):
        job(spark, source_dir, output_dir)
    write_feed_file(2)
    assert_matches_sql(
        job, job(spark, source_dir, output_dir, files_per_batch=1), source_dir
    )
    assert_matches_sql(job, job(spark, source_dir, output_dir), source_dir)


def test_streaming_index_ranking_matches_batch_index(spark, tmp_path, output_dir):
    write_feed_file = make_feed_writer(tmp_path, "field_notes", 2)
    source_dir = str(tmp_path)
    write_feed_file(0)
    write_feed_file(1)
    streaming.stream_note_index(spark, source_dir, output_dir, files_per_batch=1)
    searches_df = SourceReader(spark, source_dir)["saved_searches"].select(
        "search_id", "query_text"
    )
    hits_df = open_live_index(Lake(spark, output_dir)).search(
        searches_df, "search_id", "query_text", 10
    )
    assert_matches_sql(search.keyword_search, hits_df, source_dir)


def test_stream_with_target_lag_keeps_ingesting_new_files(spark, tmp_path, output_dir):
    write_feed_file = make_feed_writer(tmp_path, "prescriptions", 2)
    job = streaming.stream_curate_prescriptions
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job, spark, str(tmp_path), output_dir, target_lag="200 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            for batch_id in (0, 1):
                write_feed_file(batch_id)
                while not any(
                    p.batchId == batch_id and p.numInputRows
                    for p in stream.recentProgress
                ):
                    stream.processAllAvailable()
        finally:
            stream.stop()
        assert_matches_sql(job, future.result(), str(tmp_path))


def test_trends_stream_rejects_changed_as_of_date(spark, awkward_dir, output_dir):
    streaming.stream_prescriber_trends(spark, awkward_dir, output_dir)
    with pytest.raises(ValueError, match="as of 2026-06-30"):
        streaming.stream_prescriber_trends(
            spark, awkward_dir, output_dir, as_of=days_ago(1)
        )


def test_large_note_batch_is_sorted_in_small_partitions(spark, tmp_path, output_dir):
    synthetic_notes = [
        {"note_id": f"N{n}", "note_text": f"a b c d word{n}"} for n in range(4_000)
    ]
    source_dir = write_sources(tmp_path, field_notes=synthetic_notes)
    with rows_per_task(spark, 500):
        terms_df = streaming.stream_note_index(spark, source_dir, output_dir)
    assert (
        max(count_rows_per_file(f"{output_dir}/analytics/live_note_index_postings"))
        < 1_000
    )
    assert_matches_sql(streaming.stream_note_index, terms_df, source_dir)
