"""Many-to-one joins that handle skewed join keys.

Adaptive query execution cannot split a skewed join whose other side comes directly from an
aggregation, as a deduplicated dimension does. :func:`lookup_join` therefore salts hot keys itself.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fieldlens.operators.sizing import (
    broadcast_limit,
    fits_broadcast,
    input_bytes,
    get_shuffle_partitions,
)

# Target sample size and minimum sampling fraction for hot key detection.
_SKEW_SAMPLE_BYTES = 256 * 1024 * 1024
_MIN_SAMPLE_FRACTION = 1e-5
_MIN_SAMPLE_COUNT = 20
# When rows far outnumber distinct keys, this fraction of the sample is enough to detect hot keys.
_SPARSE_SAMPLE_FRACTION = 0.05
# Limit each salt bucket to a quarter of an average task, so buckets spread evenly across tasks.
_SALT_BUCKETS_PER_TASK = 4
# The Bloom filter is a table of 64-bit words: bytes per row, and bits set per key.
_BLOOM_ROW_BYTES = 24
_BLOOM_BITS = 4
# Hash tables cannot spill, so cap the build side at about this many stored bytes per task.
_HASH_JOIN_BYTES = 4 * 1024 * 1024

_hot_key_cache: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` only if it is known to fit the broadcast limit."""
    return broadcast(df) if fits_broadcast(df) else df


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    row_id: str | None = None,
    skewed_like: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    A small lookup table is broadcast. Otherwise each hot key, including null, is salted across
    several tasks, and only the lookup rows for those keys are replicated. The salt comes from
    ``row_id``, or else from the input partition id; both are deterministic across task retries.

    Hot keys are detected on ``skewed_like`` if it is given. Passing the source table avoids
    computing ``df`` just to sample it, and lets several joins share one sample.

    Set ``hashed`` if ``df`` has far more rows than ``lookup_df``. A shuffle hash join then avoids
    the sort, provided that each task can hold its partition of the lookup table in memory.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep unmatched table rows, as a {how} join does"
        )
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    fits_hash_join = input_bytes(
        lookup_df
    ) <= _HASH_JOIN_BYTES * get_shuffle_partitions(df.sparkSession)
    lookup_df = prune_to_keys(lookup_df, df, keys)
    skew_source = df if skewed_like is None else skewed_like
    if hashed and fits_hash_join:
        lookup_df = lookup_df.hint("shuffle_hash")
        skew_source = skew_source.sample(_SPARSE_SAMPLE_FRACTION, seed=0)
    hot_keys = detect_hot_keys(skew_source, keys)
    if not hot_keys:
        return df.join(lookup_df, keys, how)
    n_buckets = _salt_bucket_count(xxhash64(*keys), hot_keys)
    salt_source = xxhash64(row_id) if row_id else spark_partition_id()
    salted = df.withColumn("_piece", pmod(salt_source, n_buckets).cast("int"))
    replicated = lookup_df.withColumn(
        "_piece", explode(sequence(lit(0), n_buckets - 1))
    )
    return salted.join(replicated, [*keys, "_piece"], how).drop("_piece")


def prune_to_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Filter a large ``df`` to the keys of a small ``keys_df``, so that their join shuffles less.

    This keeps it cheap to join a small batch to a very large dimension.
    """
    if fits_broadcast(df) or not fits_broadcast(keys_df):
        return df
    return df.join(broadcast(keys_df.select(*keys).distinct()), list(keys), "left_semi")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it, allowing false positives.

    The keys are broadcast if they fit. Otherwise a Bloom filter sized to the broadcast limit is
    used, whose false positive rate grows with the number of keys.
    """
    return _apply_key_prefilter(df, keys_df, key, "left_semi")


def prefilter_complement(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return exactly the rows :func:`prefilter_by_keys` drops. None has a key in ``keys_df``."""
    return _apply_key_prefilter(df, keys_df, key, "left_anti")


def _apply_key_prefilter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    if fits_broadcast(keys_df):
        return df.join(broadcast(keys_df.select(key)), key, how)
    n_words = broadcast_limit(df.sparkSession) // _BLOOM_ROW_BYTES
    if n_words < 1:
        return df if how == "left_semi" else df.limit(0)
    word_index = pmod(xxhash64(key), lit(n_words))
    bit_positions = (F.hash(key, lit(seed)) for seed in range(_BLOOM_BITS))
    bit_masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    key_mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        key_mask.bitwiseAND(col("_bits")) == key_mask
    )
    return df.join(broadcast(bloom_filter), might_contain, how)


def flag_key_exists(
    df: DataFrame, parent: DataFrame, key: str, flag_col: str, row_id: str | None = None
) -> DataFrame:
    """Add a boolean ``flag_col`` for whether the row's key occurs at least once in ``parent``."""
    parent_keys = parent.select(key).distinct().withColumn(flag_col, lit(True))
    return lookup_join(df, parent_keys, key, row_id=row_id).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def detect_hot_keys(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map the hash of each key that would overload a task to its number of salt buckets.

    The result is bounded, because fewer than ``total_buckets`` keys can each hold more than
    ``1 / total_buckets`` of the rows. Sampling only affects how the join is partitioned; every row
    is still joined. Results are cached per DataFrame and join key, so repeated joins sample once.
    """
    cache_key = (
        tuple(keys),
        get_shuffle_partitions(df.sparkSession) * _SALT_BUCKETS_PER_TASK,
    )
    cache = _hot_key_cache.setdefault(df, {})
    if cache_key not in cache:
        cache[cache_key] = _probe(df, *cache_key)
    return cache[cache_key]


def _probe(df: DataFrame, keys: Sequence[str], total_buckets: int) -> dict[int, int]:
    fraction = min(
        1.0, max(_MIN_SAMPLE_FRACTION, _SKEW_SAMPLE_BYTES / max(input_bytes(df), 1))
    )
    sample = df.select(xxhash64(*keys).alias("key")).sample(fraction=fraction, seed=0)
    counts = sample.groupBy("key").count()
    load = col("count") * total_buckets / counts.agg(F.sum("count")).scalar()
    hot_keys = counts.filter((load > 1) & (col("count") >= _MIN_SAMPLE_COUNT)).select(
        "key", load
    )
    return {
        key: 2 ** math.ceil(math.log2(key_load)) for key, key_load in hot_keys.collect()
    }


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Like :func:`union_by_name`, with a leading ``label_col`` that names each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def _salt_bucket_count(key_hash: Column, hot_keys: dict[int, int]) -> Column:
    cases = [
        when(key_hash.isin([key for key in hot_keys if hot_keys[key] == count]), count)
        for count in sorted(set(hot_keys.values()), reverse=True)
    ]
    return coalesce(*cases, lit(1))
