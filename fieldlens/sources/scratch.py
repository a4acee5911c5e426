"""Intermediate results, materialized on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from fieldlens.errors import StorageError
from fieldlens.sources.files import hadoop_path

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_scope")


def shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session without separate executors may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise StorageError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _temporary_folder()


@cache
def _temporary_folder() -> str:
    return tempfile.mkdtemp(prefix="fieldlens-")


def unique_folder_path(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> str:
    """Return a unique path under ``parent``, by default this application's shared subdirectory."""
    parent = (
        parent or f"{shared_folder(spark)}/fieldlens-{spark.sparkContext.applicationId}"
    )
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str, parent: str | None = None) -> str:
    """Return a :func:`unique_folder_path` that any enclosing :func:`scratch_scope` will delete."""
    path = unique_folder_path(spark, prefix, parent)
    _scoped_scratch_paths.get([]).append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    This truncates lineage like a checkpoint, and also gives downstream steps column pruning and
    accurate size statistics.
    """
    return _write(df, scratch_folder(df.sparkSession, "step"))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written inside this block on exit.

    DataFrames created in the block must not be used afterwards. Nothing else is ever deleted.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scratch_paths:
            fs, path = hadoop_path(spark, folder)
            fs.delete(path, True)


def tidy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to clean up its intermediate results. It must return only stored tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


def self_contained(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result on shared storage and clean up its intermediates."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        result_path = scratch_folder(spark, "result")
        with scratch_scope(spark):
            return _write(job(spark, *args, **kwargs), result_path)

    return wrapper


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
