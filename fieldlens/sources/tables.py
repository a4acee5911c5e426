"""Reader for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fieldlens.errors import SchemaError
from fieldlens.session import run_concurrently
from fieldlens.sources.files import Location
from fieldlens.sources.schemas import SCHEMAS, schema_ddl


class SourceReader:
    """Reads the tables in a source directory using their declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.folder = Location(spark, source_dir)

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(schema_ddl(table)).parquet(
            self.location(table).path
        )

    def location(self, table: str) -> Location:
        """Return the storage location of ``table``."""
        return self.folder / f"{table}.parquet"

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read ``table`` as a stream of existing and newly arriving files."""
        # Spark would otherwise skip a newly delivered file whose timestamp is over a week old.
        reader = self.spark.readStream.schema(schema_ddl(table)).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Use a glob so that the path can be either a single file or a directory.
        return reader.parquet(f"{self.folder.path}/{{{table}.parquet}}")

    def validate(self, *tables: str) -> None:
        """Raise :class:`SchemaError` listing missing tables or columns and any type mismatches."""
        results = run_concurrently(
            self.spark, *(partial(self._problems, table) for table in tables)
        )
        errors = [error for table_errors in results for error in table_errors]
        if errors:
            raise SchemaError("; ".join(errors))

    def _problems(self, table: str) -> list[str]:
        location = self.location(table)
        if not location.exists():
            return [f"{table} is missing"]
        actual_types = {
            name.lower(): dtype
            for name, dtype in self.spark.read.parquet(location.path).dtypes
        }
        errors = []
        for column, expected_type in SCHEMAS[table].items():
            if column not in actual_types:
                errors.append(f"{table}.{column} is missing")
            elif actual_types[column].removesuffix(
                "_ntz"
            ) != expected_type.removesuffix("_ntz"):
                errors.append(
                    f"{table}.{column} is {actual_types[column]}, not {expected_type}"
                )
        return errors
