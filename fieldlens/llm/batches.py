"""Applying vectorized functions to a text column in size-bounded blocks of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from fieldlens.llm.frames import null_to_empty, with_struct_fields
from fieldlens.llm.ragged import slice_by_budget

# Intermediate arrays use tens of times as much memory as the input text.
BLOCK_BYTES = 2 * 1024 * 1024
_BATCH_LIMIT_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few blocks, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_LIMIT_KEY, None) is None:
        spark.conf.set(_BATCH_LIMIT_KEY, str(4 * BLOCK_BYTES - BLOCK_BYTES // 8))


def valid_text(text: Column | str) -> Column:
    """Sanitize text for Arrow: null becomes empty, and invalid UTF-8 bytes become U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def describe_texts(
    docs: DataFrame, text: str, describe: Callable[[pa.Array], dict], fields: str
) -> DataFrame:
    """Apply ``describe`` to each block of texts and add the columns declared in ``fields``.

    Only the text column is sent to Python, and there is no shuffle.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf(fields)
    def describe_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(describe(texts[block]))
            for block in _iter_block_slices(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in a filter on its result.
    return with_struct_fields(docs, describe_udf.asNondeterministic()(valid_text(text)))


def map_text_blocks(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with batches split into blocks by the byte size of the ``text`` column."""
    limit_arrow_batch_size(df.sparkSession)

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return func(
            batch[block]
            for batch in batches
            for block in _iter_block_slices(batch["text"])
        )

    return df.withColumn("text", valid_text("text")).mapInArrow(map_blocks, schema)


def _iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    return slice_by_budget(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
