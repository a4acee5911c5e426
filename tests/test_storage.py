"""Tests for source schema validation, lake tables and keyed-table upserts."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, when

from fieldlens.errors import SchemaError, StorageError
from fieldlens.operators.upserts import KeyedTable
from fieldlens.session import run_concurrently
from fieldlens.sources.lake import Lake, QuarantineSplit
from fieldlens.sources.scratch import materialize, scratch_scope, shared_folder
from fieldlens.sources.tables import SourceReader
from tests.support import (
    SimulatedCrash,
    logged_stages,
    session_settings,
    stop_before_publishing,
    collect_sorted_tuples,
    write_sources,
)


@pytest.fixture
def table(spark, output_dir):
    return Lake(spark, output_dir)["app.numbers"]


def numbers(spark, start, end):
    return spark.range(start, end, 1, 2).withColumn("part", (col("id") % 3).cast("int"))


def test_validation_reports_all_schema_errors(spark, tmp_path):
    sources = SourceReader(spark, write_sources(tmp_path, skip=["glossary"]))
    pq.write_table(
        pa.table({"kind": [1], "spelling": ["a"]}), tmp_path / "label_aliases.parquet"
    )
    sources.validate("hcp_master", "prescriptions", "saved_searches")
    with pytest.raises(SchemaError) as exc_info:
        sources.validate("glossary", "label_aliases")
    assert str(exc_info.value).split("; ") == [
        "glossary is missing",
        "label_aliases.kind is bigint, not string",
        "label_aliases.canonical is missing",
    ]


@pytest.mark.parametrize("legacy_timestamps", [False, True])
def test_reads_uppercase_columns_and_utc_timestamps(spark, tmp_path, legacy_timestamps):
    sources = SourceReader(
        spark, write_sources(tmp_path, prescriptions=[{"prescription_id": "1"}])
    )
    arrow_table = pq.read_table(tmp_path / "prescriptions.parquet")
    utc_table = arrow_table.set_column(
        6, "received_at", arrow_table["received_at"].cast(pa.timestamp("us", "UTC"))
    )
    pq.write_table(
        utc_table.rename_columns([name.upper() for name in arrow_table.column_names]),
        tmp_path / "prescriptions.parquet",
        use_deprecated_int96_timestamps=legacy_timestamps,
    )
    sources.validate("prescriptions")
    result_df = sources["prescriptions"].select(
        "prescription_id", col("received_at").cast("string")
    )
    assert collect_sorted_tuples(result_df) == [("1", "2026-06-30 00:00:00")]


def test_table_can_be_overwritten_from_its_own_data(spark, table):
    before_df = table.replace(numbers(spark, 0, 5))
    after_df = table.replace(before_df.filter("id > 2"))
    assert (
        collect_sorted_tuples(after_df, "id")
        == collect_sorted_tuples(table.read(), "id")
        == [(3,), (4,)]
    )
    assert before_df.count() == 5


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(numbers(spark, 0, 5), batch=1)
    failing_df = numbers(spark, 0, 100).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        table.append(failing_df, batch=2)
    assert (table.read().count(), table.mark("batch")) == (5, 1)


def test_failed_check_publishes_no_tables(spark, output_dir):
    lake = Lake(spark, output_dir)

    def failing_check(staged_tables):
        raise ValueError(staged_tables["app.b"].count())

    with pytest.raises(ValueError, match="2"):
        lake.replace_all(
            {"app.a": spark.range(1), "app.b": spark.range(2)}, check=failing_check
        )
    assert not lake["app.a"].exists() and not lake["app.b"].exists()


def test_multi_table_publish_is_atomic_on_crash(spark, output_dir):
    lake = Lake(spark, output_dir)
    table_names = ("app.a", "app.b")

    def get_row_counts():
        return [df.count() for df in lake.read_together(*table_names)]

    lake.replace_all(dict.fromkeys(table_names, spark.range(1)), run=1)
    with stop_before_publishing("app/b"), pytest.raises(SimulatedCrash):
        lake.replace_all(dict.fromkeys(table_names, spark.range(2)), run=2)
    assert (get_row_counts(), lake["app.a"].mark("run")) == ([1, 1], 1)
    lake.replace_all(dict.fromkeys(table_names, spark.range(3)))
    assert get_row_counts() == [3, 3]


@pytest.mark.parametrize("n_rejected", [0, 2, 6])
def test_single_write_routes_rows_to_valid_and_quarantine_tables(
    spark, output_dir, n_rejected
):
    reasons = when(col("id") < n_rejected, "low").otherwise("")
    df = numbers(spark, 0, 6).withColumn("reasons", reasons)
    split = QuarantineSplit(
        df, "app.good", "app.bad", derived=["part"], partition_by="part"
    )
    tables = Lake(spark, output_dir).replace_all({}, triaged=[split])
    assert collect_sorted_tuples(tables["app.good"]) == collect_sorted_tuples(
        numbers(spark, n_rejected, 6)
    )
    assert collect_sorted_tuples(tables["app.bad"]) == [
        (n, "low") for n in range(n_rejected)
    ]


def test_partition_overwrite_preserves_files_of_other_partitions(spark, table):
    files_before = set(table.replace(numbers(spark, 0, 9), "part").inputFiles())
    table.replace_partitions(numbers(spark, 10, 11))
    after_df = table.read()
    assert [row.id for row in after_df.orderBy("id").collect()] == [
        0,
        2,
        3,
        5,
        6,
        8,
        10,
    ]
    assert files_before & set(after_df.inputFiles()) == {
        file for file in files_before if "part=1" not in file
    }


def test_empty_partitioned_table_preserves_schema(spark, table):
    assert (
        table.replace(numbers(spark, 0, 0), "part").dtypes
        == numbers(spark, 0, 0).dtypes
    )
    table.append(numbers(spark, 0, 2))
    assert table.read().count() == 2


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_compaction_preserves_rows_and_metadata_and_supersedes_old_dirs(
    spark, table, partition_by
):
    for batch in range(3):
        table.append(
            numbers(spark, batch * 5, batch * 5 + 5), partition_by, batch=batch
        )
    assert table.superseded() == []
    n_files = len(table.read().inputFiles())
    table.compact()
    compacted_df = table.read()
    assert (collect_sorted_tuples(compacted_df), table.mark("batch")) == (
        collect_sorted_tuples(numbers(spark, 0, 15)),
        2,
    )
    assert len(compacted_df.inputFiles()) == 3 < n_files
    assert len(table.superseded()) == (3 if partition_by else 2)


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(StorageError, match="no table"):
        table.read()
    table.replace(numbers(spark, 0, 2))
    with pytest.raises(StorageError, match="holds"):
        table.append(spark.range(2))


def test_default_output_dir_comes_from_session_config(spark, output_dir):
    with session_settings(spark, {"spark.fieldlens.output.dir": output_dir}):
        assert Lake(spark).root.path == output_dir
    assert Lake(spark).root.path.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(4)))
        files = [Path(urlparse(file).path) for file in scoped_df.inputFiles()]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files) and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_small_upserts_do_not_rewrite_existing_files(spark, table, broadcast_limit):
    keyed_table = KeyedTable(table, "id")
    keyed_table.merge(numbers(spark, 0, 10_000))
    files_before = set(table.read().inputFiles())
    for value in (-1, -2):
        keyed_table.merge(
            spark.range(9_999, 10_001, 1, 1).withColumn("part", lit(value))
        )
    assert files_before < set(table.read().inputFiles())
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert keyed_table.read().count() == 10_001
        assert sorted(
            collect_sorted_tuples(keyed_table.read().filter("id > 9997"))
        ) == [
            (9998, 2),
            (9999, -2),
            (10_000, -2),
        ]


def test_large_upserts_are_compacted_into_base_table(spark, table):
    keyed_table = KeyedTable(table, "id")
    keyed_table.merge(numbers(spark, 0, 100), batch=0)
    keyed_table.merge(numbers(spark, 50, 200), batch=1)
    assert collect_sorted_tuples(table.read(), "id", "part") == collect_sorted_tuples(
        numbers(spark, 0, 200)
    )
    assert (table.mark("revision"), table.mark("batch")) == (0, 1)


def test_quarantine_split_does_not_buffer_rows_in_memory(spark, output_dir):
    reasons = when(col("part") == 0, "bad").otherwise("")
    split = QuarantineSplit(
        numbers(spark, 0, 900).withColumn("reasons", reasons), "app.good", "app.bad"
    )
    with logged_stages(spark) as stages:
        tables = Lake(spark, output_dir).replace_all({}, triaged=[split])
    assert (
        max(stage.get("internal.metrics.peakExecutionMemory", 0) for stage in stages)
        == 0
    )
    assert (tables["app.good"].count(), tables["app.bad"].count()) == (600, 300)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None
