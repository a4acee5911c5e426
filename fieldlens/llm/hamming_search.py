"""Exact top-k search over binary codes by Hamming distance."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    explode,
    get,
    isnan,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from fieldlens.functions.arrays import bind_once
from fieldlens.llm import ragged
from fieldlens.llm.batches import limit_arrow_batch_size
from fieldlens.llm.multi_index import MultiIndex
from fieldlens.operators.ranking import top_k
from fieldlens.operators.sizing import get_shuffle_partitions
from fieldlens.sources.scratch import materialize


def sign_code(vector: Column | str) -> Column:
    """Quantize a vector to one bit per element, set if positive, most significant bit first.

    The last byte is zero-padded. Null and NaN elements map to 0; a null or empty vector gives null.
    """

    def encode(values: Column) -> Column:
        def to_hex(nibble: Column) -> Column:
            elements = [get(values, 4 * nibble + bit) for bit in range(4)]
            signs = [when((x > 0) & ~isnan(x), 1).otherwise(0) for x in elements]
            return F.hex(8 * signs[0] + 4 * signs[1] + 2 * signs[2] + signs[3])

        nibbles = sequence(lit(0), (2 * ceil(size(values) / 8) - 1).cast("int"))
        return when(size(values) > 0, unhex(array_join(transform(nibbles, to_hex), "")))

    return bind_once(col(vector) if isinstance(vector, str) else vector, encode)


def nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    k: int = 10,
    row_id: str = "id",
    code: str = "code",
    shard_size: int = 262_144,
    block_size: int = 16_384,
) -> DataFrame:
    """Find each query's ``k`` nearest items as ``query_id``, ``rank``, ``item_id``, ``distance``.

    Both inputs need an integer ``row_id`` and a binary ``code``. Ranks start at 1 and ties go to
    the lower id; self-matches are included. Only codes of equal length are compared, so a query
    may return fewer than ``k`` items. Rows with a null id or a null or empty code are ignored.
    Rows are deduplicated by id, keeping the smallest code.

    Items are partitioned into shards and queries into blocks, of at most roughly the given sizes.
    A task indexes one shard at a time and searches it for one query block, and only each pair's
    top ``k`` per query are shuffled. Neither size affects the result.
    """
    spark = items.sparkSession
    limit_arrow_batch_size(spark)
    # Ties are broken by id, so only the first k items with the same code can appear in any top k.
    items = top_k(
        _deduplicate_codes(items, row_id, code), ["code"], ["id"], k, "copy"
    ).drop("copy")
    items = materialize(items)
    queries = materialize(_deduplicate_codes(queries, row_id, code))
    min_splits = math.ceil(math.sqrt(spark.sparkContext.defaultParallelism))
    n_shards = max(min_splits, math.ceil(items.count() / shard_size))
    n_blocks = max(min_splits, math.ceil(queries.count() / block_size))

    join_keys = ["width", "shard", "block"]
    shards = _parts(items, "shard", n_shards, "items").withColumn(
        "block", _explode_range(n_blocks)
    )
    blocks = _parts(queries, "block", n_blocks, "queries").withColumn(
        "shard", _explode_range(n_shards)
    )
    # An explicit partition count stops Spark from coalescing tiles (shard-block pairs), which are
    # small but expensive to search.
    shards, blocks = (
        df.repartition(get_shuffle_partitions(spark), *join_keys)
        for df in (shards, blocks)
    )
    hits_df = shards.join(blocks.hint("merge"), join_keys).mapInArrow(
        partial(_search_tiles, k=k), "query_id long, item_id long, distance int"
    )
    ranked_df = top_k(hits_df, ["query_id"], ["distance", "item_id"], k, "rank")
    return ranked_df.select("query_id", "rank", "item_id", "distance")


def _deduplicate_codes(df: DataFrame, row_id: str, code: str) -> DataFrame:
    codes_df = df.select(col(row_id).cast("long").alias("id"), col(code).alias("code"))
    valid_df = codes_df.filter(col("id").isNotNull() & (octet_length("code") > 0))
    return valid_df.groupBy("id").agg(F.min("code").alias("code"))


def _parts(
    df: DataFrame, bucket_col: str, n_buckets: int, output_col: str
) -> DataFrame:
    """Group rows by code width and hash bucket, collecting them in ``output_col`` sorted by id."""
    bucket = pmod(xxhash64("id"), lit(n_buckets)).cast("int")
    grouped = df.groupBy(octet_length("code").alias("width"), bucket.alias(bucket_col))
    return grouped.agg(sort_array(collect_list(struct("id", "code"))).alias(output_col))


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for items, queries in zip(batch["items"], batch["queries"]):
            item_ids, item_codes = _extract_ids_and_codes(items.values)
            query_ids, query_codes = _extract_ids_and_codes(queries.values)
            distances, indices = MultiIndex(item_codes).search(query_codes, k)
            hits = {
                "query_id": np.repeat(query_ids, indices.shape[1]),
                "item_id": item_ids[indices.ravel()],
                "distance": distances.ravel().astype(np.int32),
            }
            yield pa.record_batch(hits)


def _extract_ids_and_codes(records: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    ids, codes = records.flatten()
    return ids.to_numpy(), ragged.from_bytes(codes)[0].reshape(len(ids), -1)
