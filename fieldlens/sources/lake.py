"""Versioned output tables: plain Parquet directories, committed via a small version file.

Each write goes to a new directory, which becomes visible to readers only once a version file lists
it. A failed job therefore never exposes a partial write, a job can read the table it overwrites,
and no data is ever deleted. In a multi-table write, all versions reference the same commit and
become visible atomically when its commit file is created. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from fieldlens.errors import StorageError
from fieldlens.session import run_concurrently
from fieldlens.sources.files import Location
from fieldlens.sources.literals import empty_df
from fieldlens.sources.scratch import unique_folder_path, scratch_folder, scratch_scope

LAYERS = ("raw", "analytics", "quarantine", "app")

_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data directories and the progress markers (``marks``) saved with it."""

    schema: dict
    partition_by: str | None
    folders: list[str]
    marks: dict[str, Any] = field(default_factory=dict)
    commit: str | None = None


@dataclass(frozen=True)
class QuarantineSplit:
    """A write that routes rows with empty ``reasons`` to ``accepted``, the rest to ``rejected``.

    Only the rejected table keeps the ``reasons`` column. Only the accepted table has the
    ``derived`` columns, and ``partition_by`` names the one it is partitioned by.
    """

    rows: DataFrame
    accepted: str
    rejected: str
    derived: Sequence[str] = ()
    partition_by: str | None = None


class Table:
    """A versioned table. Any ``marks`` passed to a write are committed atomically with its data."""

    def __init__(self, location: Location, commits_dir: Location):
        self.location = location
        self._versions = location / "_versions"
        self._commits = commits_dir

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._committed() is not None

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker of the current version, such as the last committed batch."""
        version = self._committed()
        return version.marks.get(name, default) if version else default

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read ``version``, which may be staged. Defaults to the current version."""
        version = version or self.current()
        spark = self.location.spark
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return empty_df(spark, schema)
        reader = spark.read.schema(schema).option("basePath", self.location.path)
        paths = [(self.location / folder).path for folder in version.folders]
        return reader.parquet(*paths).select(schema.names)

    def read_split(self) -> tuple[DataFrame, DataFrame]:
        """Read an unpartitioned table as (rows of the last overwrite, rows appended since)."""
        version = self.current()
        base = replace(version, folders=version.folders[:1])
        delta = replace(version, folders=version.folders[1:])
        return self.read(base), self.read(delta)

    def replace(
        self, df: DataFrame, partition_by: str | None = None, **marks: Any
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written data."""
        version = replace(self.stage(df, partition_by), marks=marks)
        self.publish(version)
        return self.read(version)

    def append(
        self, df: DataFrame, partition_by: str | None = None, **marks: Any
    ) -> None:
        """Append ``df``, creating the table if it does not exist."""
        current = self._committed()
        self.append_staged(
            self.stage(df, current.partition_by if current else partition_by), **marks
        )

    def append_staged(self, staged: TableVersion, **marks: Any) -> None:
        """Like :meth:`append`, but for data that is already staged."""
        if self.exists():
            self._extend(staged, marks, replace_partitions=False)
        else:
            self.publish(replace(staged, marks=marks))

    def replace_partitions(self, df: DataFrame, **marks: Any) -> None:
        """Overwrite the partitions present in ``df``, leaving all other partitions untouched."""
        self._extend(
            self.stage(df, self.current().partition_by), marks, replace_partitions=True
        )

    def compact(self) -> None:
        """Compact the small files left by repeated appends, preserving data and ``marks``."""
        current = self.current()
        if current.partition_by:
            self.replace(self.read(current), current.partition_by, **current.marks)
        elif len(current.folders) > 2:
            compacted = self.stage(self.read_split()[1].hint("rebalance"))
            self.publish(
                replace(current, folders=current.folders[:1] + compacted.folders)
            )

    def superseded(self) -> list[str]:
        """Return the data directories that the current version does not reference.

        They are safe to delete once no job is writing the table or reading an older version.
        """
        active = {folder.partition("/")[0] for folder in self.current().folders}
        return [
            (self.location / name).path
            for name in self.location.names()
            if name not in active
        ]

    def stage(self, df: DataFrame, partition_by: str | None = None) -> TableVersion:
        """Write ``df`` to a new directory that is not yet visible to readers."""
        folder = _new_write_folder()
        _write(
            df,
            self.location / folder,
            [partition_by] if partition_by else [],
            partition_by,
        )
        return self._staged(folder, df.schema, partition_by)

    def adopt(
        self, source: Location, schema: StructType, partition_by: str | None
    ) -> TableVersion:
        """Stage ``source`` by moving it into the table. A missing directory is treated as empty."""
        if not source.exists():
            return TableVersion(schema.jsonValue(), partition_by, [])
        folder = _new_write_folder()
        source.move_to(self.location / folder)
        return self._staged(folder, schema, partition_by)

    def publish(self, version: TableVersion) -> None:
        """Publish a staged version to readers by writing the next version file."""
        self._versions.publish_text(
            _version_file(self._latest() + 1), json.dumps(asdict(version))
        )

    def current(self) -> TableVersion:
        """Return the latest committed version."""
        version = self._committed()
        if version is None:
            raise StorageError(f"no table has been stored at {self.location.path}")
        return version

    def _latest(self) -> int:
        return int((self._versions.last_name("*.json") or "0").removesuffix(".json"))

    def _committed(self) -> TableVersion | None:
        for number in range(self._latest(), 0, -1):
            version = TableVersion(
                **json.loads((self._versions / _version_file(number)).read_text())
            )
            if version.commit is None or (self._commits / version.commit).exists():
                return version
        return None

    def _staged(
        self, folder: str, schema: StructType, partition_by: str | None
    ) -> TableVersion:
        if partition_by is None:
            return TableVersion(schema.jsonValue(), None, [folder])
        partitions = [f"{folder}/{name}" for name in (self.location / folder).names()]
        return TableVersion(schema.jsonValue(), partition_by, partitions)

    def _extend(
        self, staged: TableVersion, marks: dict, replace_partitions: bool
    ) -> None:
        current, added = self.current(), staged.folders
        current_types = _column_types(current)
        staged_types = _column_types(staged)
        if staged_types != current_types:
            raise StorageError(
                f"{self.location.path} holds {current_types}, not {staged_types}"
            )
        replaced = (
            {_partition_path(folder) for folder in added}
            if replace_partitions
            else set()
        )
        retained = [
            folder
            for folder in current.folders
            if _partition_path(folder) not in replaced
        ]
        self.publish(
            replace(current, folders=retained + added, marks={**current.marks, **marks})
        )


class Lake:
    """The tables under one output directory, accessed as ``lake["layer.table"]``.

    ``output_dir`` defaults to the ``spark.fieldlens.output.dir`` session config or, if that is
    unset, to a new directory on shared storage.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        root = output_dir or spark.conf.get("spark.fieldlens.output.dir", None)
        self.spark = spark
        self.root = Location(spark, root or unique_folder_path(spark, "lake"))
        self._commits = self.root / "_commits"

    def __getitem__(self, name: str) -> Table:
        layer, table = name.split(".")
        return Table(self.root / layer / table, self._commits)

    def create_layers(self) -> None:
        """Create the standard layer directories if they do not exist."""
        for layer in LAYERS:
            (self.root / layer).make_folder()

    def read_together(self, *names: str) -> list[DataFrame]:
        """Read a consistent snapshot of several tables, even while a job is overwriting them."""
        previous, versions = None, [self[name].current() for name in names]
        while versions != previous:
            previous, versions = versions, [self[name].current() for name in names]
        return [self[name].read(version) for name, version in zip(names, versions)]

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        partition_by: Mapping[str, str] | None = None,
        check: Callable[[dict[str, DataFrame]], None] | None = None,
        triaged: Sequence[QuarantineSplit] = (),
        **marks: Any,
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and commit them atomically.

        ``check`` validates the staged data; if it raises, every table keeps its previous version.
        """

        def stage_table(name: str) -> dict[str, TableVersion]:
            return {
                name: self[name].stage(tables[name], (partition_by or {}).get(name))
            }

        writes = [partial(stage_table, name) for name in tables]
        writes += [partial(self.stage_triaged, split) for split in triaged]
        with _concurrent_file_writers(triaged):
            staged = {
                n: v
                for result in run_concurrently(self.spark, *writes)
                for n, v in result.items()
            }
        staged_dfs = {
            name: self[name].read(version) for name, version in staged.items()
        }
        if check:
            check(staged_dfs)
        commit_id = uuid.uuid4().hex
        for name, version in staged.items():
            self[name].publish(replace(version, marks=marks, commit=commit_id))
        self._commits.publish_text(commit_id, json.dumps(sorted(staged)))
        return staged_dfs

    def stage_triaged(self, split: QuarantineSplit) -> dict[str, TableVersion]:
        """Stage the accepted and rejected tables in a single pass to avoid caching the input."""
        df = split.rows.withColumn("passed", col("reasons") == "")
        partition_col = split.partition_by
        accepted_df = split.rows.drop("reasons")
        rejected_df = split.rows.drop(*split.derived)
        rejected_subdir = "passed=false"
        if partition_col:
            df = df.withColumn(partition_col, when(col("passed"), col(partition_col)))
            rejected_subdir += f"/{partition_col}=__HIVE_DEFAULT_PARTITION__"
        with scratch_scope(self.spark), _concurrent_file_writers([split]):
            target = Location(
                self.spark, scratch_folder(self.spark, "_staging", self.root.path)
            )
            _write(
                df,
                target,
                ["passed", partition_col] if partition_col else ["passed"],
                partition_col,
            )
            outputs = {
                split.accepted: (
                    target / "passed=true",
                    accepted_df.schema,
                    partition_col,
                ),
                split.rejected: (target / rejected_subdir, rejected_df.schema, None),
            }
            return {name: self[name].adopt(*output) for name, output in outputs.items()}


@contextmanager
def _concurrent_file_writers(triaged: Sequence[QuarantineSplit]) -> Iterator[None]:
    """Let each task keep one file open per ``passed`` value, unless the session sets its own limit.

    Otherwise each task sorts its entire input by ``passed``. Partitioned splits are skipped because
    their tasks are already small.
    """
    sessions = {split.rows.sparkSession for split in triaged if not split.partition_by}
    unconfigured = [
        spark
        for spark in sessions
        if spark.conf.get(_MAX_FILE_WRITERS_CONF, None) is None
    ]
    for spark in unconfigured:
        # Spark falls back to sorting as soon as the limit is reached, so two writers need a limit of 3.
        spark.conf.set(_MAX_FILE_WRITERS_CONF, "3")
    try:
        yield
    finally:
        for spark in unconfigured:
            spark.conf.unset(_MAX_FILE_WRITERS_CONF)


def _write(
    df: DataFrame,
    target: Location,
    partition_cols: list[str],
    rebalance_col: str | None,
) -> None:
    # Rebalancing avoids small files while still splitting skewed partitions.
    df = df.hint("rebalance", rebalance_col) if rebalance_col else df
    df.write.partitionBy(*partition_cols).parquet(target.path)


def _new_write_folder() -> str:
    return f"write_id=w{uuid.uuid4().hex}"


def _column_types(version: TableVersion) -> dict[str, str]:
    return {
        c.name: c.dataType.simpleString() for c in StructType.fromJson(version.schema)
    }


def _version_file(number: int) -> str:
    return f"{number:010d}.json"


def _partition_path(folder: str) -> str:
    return folder.partition("/")[2]
