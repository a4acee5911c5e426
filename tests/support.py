"""Test helpers for building small source directories and comparing results."""

import json
import math
import uuid
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fieldlens.operators import sizing
from fieldlens.plans.commercial import AS_OF
from fieldlens.sources.lake import Table
from fieldlens.sources.schemas import SCHEMAS
from fieldlens.sql import get_job_sql, with_shared_views

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(4,3)": pa.decimal128(4, 3),
    "decimal(5,2)": pa.decimal128(5, 2),
    "array<float>": pa.list_(pa.float32()),
}

# Defaults for non-nullable columns, used when a test does not set them.
COLUMN_DEFAULTS = {
    "prescription_date": AS_OF,
    "note_date": AS_OF,
    "report_quarter": date(2026, 4, 1),
    "received_at": datetime(2026, 6, 30),
    "changed_at": datetime(2026, 6, 30),
    "asked_at": datetime(2026, 6, 30),
    "user_id": 1,
}


def days_ago(days):
    return AS_OF - timedelta(days=days)


def write_table(path, table, rows):
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in SCHEMAS[table].items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([COLUMN_DEFAULTS | row for row in rows], schema), path
    )


def write_sources(source_dir, skip=(), **tables):
    """Write source tables from lists of row dicts and return the directory path.

    Tables with no rows given are written empty, and tables in ``skip`` are not written.
    """
    for table in SCHEMAS.keys() - set(skip):
        write_table(Path(source_dir) / f"{table}.parquet", table, tables.get(table, []))
    return str(source_dir)


def make_records(columns, *rows):
    """Build row dicts from space-separated column names and value tuples."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or ["*"]).collect()), key=_sort_key)


def run_sql(source_dir, statement):
    """Run a self-contained DuckDB statement against the source tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{file_pattern}'")
        return pa.table(connection.sql(statement))


def query(source_dir, text):
    """Run a DuckDB query that may reference the shared views and return its rows as dicts."""
    return run_sql(source_dir, with_shared_views(text)).to_pylist()


def assert_matches_sql(job, result, source_dir):
    """Assert that a DataFrame or Arrow table has the same schema and rows as the job's SQL."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(source_dir, get_job_sql(job))
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(
        *(zip(*table.to_pydict().values()) for table in (actual, expected))
    )


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def load_normalized_embeddings(source_dir, table):
    """Return a table's valid embeddings, L2-normalized and keyed by its first column."""
    vectors = {}
    for row in query(source_dir, f"FROM {table} WHERE len(embedding) = 32"):
        vector = np.array(row["embedding"], dtype=float)
        if np.isfinite(vector).all() and vector.any():
            vectors[next(iter(row.values()))] = vector / np.linalg.norm(vector)
    return vectors


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_before_publishing(table, after=0):
    """Simulate a crash after a job writes a version of ``layer/table`` but before it publishes it.

    The first ``after`` versions of that table are published normally.
    """
    original_publish = Table.publish
    allowed_publishes = iter(range(after))

    def publish_or_crash(self, version):
        if (
            self.location.path.endswith(f"/{table}")
            and next(allowed_publishes, None) is None
        ):
            raise SimulatedCrash(table)
        return original_publish(self, version)

    with mock.patch.object(Table, "publish", publish_or_crash):
        yield


@contextmanager
def session_settings(spark, settings):
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def logged_stages(spark):
    """Yield a list that is populated on exit with per-stage metrics from the Spark event log."""
    jvm = spark._jvm
    scala_context = spark.sparkContext._jsc.sc()
    stages = []
    log_dir = Path(spark.conf.get("spark.checkpoint.dir"), f"events-{uuid.uuid4().hex}")
    log_dir.mkdir()
    conf = scala_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    scala_context.listenerBus().waitUntilEmpty()
    scala_context.addSparkListener(listener)
    try:
        yield stages
    finally:
        scala_context.listenerBus().waitUntilEmpty()
        scala_context.removeSparkListener(listener)
        listener.stop()
    for line in (log_dir / "log").read_text().split("\n"):
        if line.startswith('{"Event":"SparkListenerStageCompleted"'):
            stage = json.loads(line)["Stage Info"]
            metrics = {
                metric["Name"]: metric["Value"] for metric in stage["Accumulables"]
            }
            output_row_metrics = (
                m for m in stage["Accumulables"] if m["Name"] == "number of output rows"
            )
            max_output_rows = max(
                (int(metric["Value"]) for metric in output_row_metrics), default=0
            )
            stages.append(
                {
                    "n_tasks": stage["Number of Tasks"],
                    "most_rows": max_output_rows,
                    **metrics,
                }
            )


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is populated on exit with each stage's shuffle write record count."""
    counts = []
    with logged_stages(spark) as stages:
        yield counts
    counts += [
        stage.get("internal.metrics.shuffle.write.recordsWritten", 0)
        for stage in stages
    ]


@contextmanager
def rows_per_task(spark, aim):
    """Temporarily set the target number of rows per task to ``aim``.

    Yields a list that is populated on exit with each stage's mean shuffle records read per task.
    """
    mean_records_read = []
    with mock.patch.object(sizing, "ROWS_PER_TASK", aim), logged_stages(
        spark
    ) as stages:
        yield mean_records_read
    metric_name = "internal.metrics.shuffle.read.recordsRead"
    mean_records_read += [
        stage.get(metric_name, 0) / stage["n_tasks"]
        for stage in stages
        if stage["n_tasks"]
    ]


def count_rows_per_file(directory):
    """Return the row count of each Parquet file under a directory."""
    return [
        pq.read_metadata(path).num_rows for path in Path(directory).rglob("*.parquet")
    ]


def read_all_parquet_as_text(directory):
    """Return the contents of all Parquet files under a directory, published or not, as a string."""
    files = [path for path in Path(directory).rglob("*.parquet") if path.is_file()]
    return repr([pq.ParquetFile(path).read().to_pydict() for path in files])


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def _sort_key(row):
    return [
        repr(round(value, 6) + 0.0 if isinstance(value, float) else value)
        for value in row
    ]
