"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-trees.

Searching a single tree of all fingerprints would visit a fixed fraction of it for every document.
Following Manku et al. (2007), the bits are split into blocks so that similar fingerprints match on
some of them, and trees are built per bucket of matching fingerprints. This loses no matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_digest

from fieldlens.llm import ragged
from fieldlens.llm.batches import describe_texts, limit_arrow_batch_size
from fieldlens.llm.bk_trees import BkForest, build_trees
from fieldlens.llm.frames import pack_rows, unpack_rows
from fieldlens.operators.components import connected_components
from fieldlens.operators.joins import (
    broadcast_if_small,
    lookup_join,
    prefilter_by_keys,
    prefilter_complement,
)
from fieldlens.operators.ranking import first_row_per_group
from fieldlens.sources.scratch import materialize

HASH_SEED = 42
KEY_BLOCKS = 2
SHARD_SIZE = 1024
_SHINGLE_BATCH_SIZE = 32_768


def add_fingerprints(
    docs: DataFrame, text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Add a ``fingerprint`` column with the 64-bit SimHash of the full text, as a signed integer.

    Text is split on ASCII whitespace and A-Z is lowercased. Each shingle of ``shingle_words`` words
    is joined with spaces and hashed with XXH64; a shorter text forms a single shingle. A bit is 1
    if it is set in more than half of the hashes. Null texts and texts without words hash to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> dict:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        digests = b"".join(_compute_simhash(data, shingle_words) for data in encoded)
        return {"fingerprint": np.frombuffer(digests, ">i8").astype(np.int64)}

    return describe_texts(docs, text, fingerprint_batch, "fingerprint long")


def near_duplicate_groups(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return the integer ``doc_id``, ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected when the Hamming distance between their fingerprints is at most
    ``max_distance``, and ``component_id`` is the minimum id in the connected component. Null and
    empty texts are matched like any other. See :func:`group_fingerprints` for null and duplicate ids.
    """
    fingerprints = _materialize_fingerprints(docs, text, doc_id, shingle_words)
    return group_fingerprints(fingerprints, max_distance).withColumnRenamed(
        "doc_id", doc_id
    )


def drop_near_duplicates(
    docs: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep the row with the minimum id in each of the :func:`near_duplicate_groups`, with all columns.

    Exactly one row per group is kept, even if ids are null or shared by several texts. Null ids sort
    last, and ties are broken by fingerprint and then by text. Only rows with a null or duplicate id
    are fingerprinted a second time.
    """
    fingerprints = _materialize_fingerprints(docs, text, doc_id, shingle_words)
    id_counts = fingerprints.groupBy(col("doc_id").alias("id")).count()
    duplicate_ids = materialize(id_counts.filter(col("count") > 1))
    first_member = F.min(
        struct(isnull("id").alias("unnamed"), "id", "fingerprint")
    ).alias("first")
    members = _with_component_roots(fingerprints, max_distance, KEY_BLOCKS, SHARD_SIZE)
    survivors = members.groupBy("root").agg(first_member).select("first.*")
    survivors = materialize(
        lookup_join(survivors, duplicate_ids, "id", row_id="fingerprint")
    )
    has_unique_id = ~col("unnamed") & isnull("count")

    packed = pack_rows(docs, id=col(doc_id).cast("long"))
    text_col = col("row")[text]
    # Most rows are kept, so only shuffle the text of rows that might be dropped.
    ids = fingerprints.select(col("doc_id").alias("id")).dropna().distinct()
    drop_ids = materialize(ids.join(survivors.filter(has_unique_id), "id", "left_anti"))
    with_id = packed.filter(isnotnull("id"))
    false_positives = lookup_join(
        prefilter_by_keys(with_id, drop_ids, "id"), drop_ids, "id", "left_anti"
    )
    kept_by_id = prefilter_complement(with_id, drop_ids, "id").unionByName(
        false_positives
    )
    ambiguous = lookup_join(packed, duplicate_ids, "id", "left_semi").unionByName(
        packed.filter(isnull("id"))
    )
    ambiguous = add_fingerprints(
        ambiguous.withColumn("text", text_col), "text", shingle_words
    )
    ambiguous = first_row_per_group(
        ambiguous, ["fingerprint"], [asc_nulls_last("id"), "text"]
    )
    ambiguous = ambiguous.join(
        survivors.filter(~has_unique_id), "fingerprint", "left_semi"
    )
    return unpack_rows(kept_by_id).union(unpack_rows(ambiguous))


def group_fingerprints(
    df: DataFrame,
    max_distance: int = 3,
    key_blocks: int = KEY_BLOCKS,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Add ``component_id`` to a DataFrame of ``doc_id`` and ``fingerprint``.

    Fingerprints are deduplicated before searching. A bucket holds the fingerprints that match on
    ``key_blocks`` of ``max_distance + key_blocks`` blocks: the defaults put each in 10 buckets with
    keys of about 26 bits, and 3 key blocks give 20 buckets with 32-bit keys. Buckets of any size are
    sharded into trees of about ``shard_size`` nodes. Neither setting affects the result.

    Matching depends only on fingerprints, so rows with a null or duplicate id are treated like any
    other. ``component_id`` is null if every id in the component is null.
    """
    members = _with_component_roots(df, max_distance, key_blocks, shard_size)
    component_ids = members.groupBy("root").agg(F.min("id").alias("component_id"))
    groups = lookup_join(members, component_ids, "root", "inner", "fingerprint")
    grouped = lookup_join(df, groups, "fingerprint", "inner", "doc_id")
    return grouped.select("doc_id", "fingerprint", "component_id")


def _materialize_fingerprints(
    docs: DataFrame, text: str, doc_id: str, shingle_words: int
) -> DataFrame:
    texts = docs.select(
        col(doc_id).cast("long").alias("doc_id"), col(text).alias("text")
    )
    return materialize(add_fingerprints(texts, "text", shingle_words).drop("text"))


def _with_component_roots(
    df: DataFrame, max_distance: int, key_blocks: int, shard_size: int
) -> DataFrame:
    """Return each distinct ``fingerprint``, its minimum ``id`` and its component's ``root``.

    The root is the minimum fingerprint in the connected component.
    """
    fingerprints = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("id"))
    )
    masks = _block_masks(max_distance, key_blocks)
    trees = materialize(_build_shard_trees(fingerprints.drop("id"), masks, shard_size))
    roots = connected_components(
        _find_edges(trees, max_distance), "fingerprint", "root"
    )
    members = fingerprints.join(broadcast_if_small(roots), "fingerprint", "left")
    return materialize(members.withColumn("root", coalesce("root", "fingerprint")))


def _compute_simhash(data: bytes, shingle_words: int) -> bytes:
    words = data.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxh64_digest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return np.packbits(bit_votes > 0).tobytes()


def _block_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return signed bit masks such that any ``max_distance`` bits lie outside at least one mask."""
    n_blocks = max_distance + key_blocks
    blocks = [
        sum(1 << bit for bit in range(start, 64, n_blocks)) for start in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, key_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _build_shard_trees(
    distinct_fingerprints: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Build one BK-tree per shard, returning a row with its bucket, shard index and nodes."""

    def bucket_key(mask: int) -> Column:
        return xxhash64(lit(mask), col("fingerprint").bitwiseAND(lit(mask)))

    @arrow_udf("array<int>")
    def compute_parents(shards: pa.Array) -> pa.Array:
        fingerprints, offsets = ragged.from_lists(shards)
        return ragged.to_lists(
            build_trees(fingerprints, offsets).astype(np.int32), offsets
        )

    limit_arrow_batch_size(distinct_fingerprints.sparkSession)
    members = distinct_fingerprints.withColumn(
        "bucket", explode(array(*map(bucket_key, masks)))
    )
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    shared_buckets = shared_buckets.select(
        "bucket", ceil(col("count") / shard_size).alias("n_shards")
    )
    return (
        lookup_join(
            members, materialize(shared_buckets), "bucket", "inner", "fingerprint"
        )
        .groupBy(
            "bucket",
            "n_shards",
            pmod(xxhash64("fingerprint"), "n_shards").alias("shard"),
        )
        .agg(sort_array(collect_list("fingerprint")).alias("nodes"))
        .withColumn("parents", compute_parents("nodes"))
    )


def _find_edges(trees: DataFrame, radius: int) -> DataFrame:
    """Find edges by probing each tree with its own shard and the later shards of its bucket.

    The trees are broadcast if their stored size allows it, and shuffle-joined otherwise. Either way,
    shard pairs are repartitioned evenly so that a skewed bucket does not end up in a single task.
    """
    probes = trees.select(
        "bucket",
        col("shard").alias("probe_shard"),
        col("nodes").alias("probes"),
        explode(sequence(lit(0), "shard")).alias("shard"),
    )
    return (
        probes.join(broadcast_if_small(trees.drop("n_shards")), ["bucket", "shard"])
        .repartition("bucket", "shard", "probe_shard")
        .mapInArrow(partial(_search_trees, radius=radius), "high long, low long")
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, offsets = ragged.from_lists(batch["nodes"])
        probes, probe_offsets = ragged.from_lists(batch["probes"])
        forest = BkForest(nodes, ragged.from_lists(batch["parents"])[0], offsets)
        for probe_idx, node_idx in forest.search(
            probes, ragged.parent_indices(probe_offsets), radius
        ):
            yield pa.record_batch(
                _reduce_to_star_edges(probes[probe_idx], nodes[node_idx]),
                ["high", "low"],
            )


def _reduce_to_star_edges(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Reduce to at most one edge per node, to its component's minimum, preserving the components."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    is_non_root = roots != np.arange(len(nodes))
    return [nodes[is_non_root], nodes[roots[is_non_root]]]
