"""Exact search for the candidate in each probe's group that shares the most terms with it.

Joining probes to candidates would produce a Cartesian product within each group. Instead, a small
group's candidates are collected into one bounded array and searched with a Spark expression. In a
large group, terms that appear on only one side are dropped first, after which most term sets are
identical and can be deduplicated. The remaining candidates are split into shards and scored by
matrix multiplication, with one block of probes per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_intersect,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    inline,
    md5,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
)

from fieldlens.operators.joins import lookup_join, union_with_label
from fieldlens.operators.ranking import first_row_per_group, add_row_numbers
from fieldlens.operators.sizing import with_reliable_size
from fieldlens.sources.scratch import materialize

_SIGNATURE_COLUMNS = ["group", "terms", "day"]
# Scores are encoded as overlap * _RANK_STRIDE + the candidate's rank within its group.
_RANK_STRIDE = 1 << 40
# Maximum number of probes, and of terms, in each matrix multiplication against a shard.
_BATCH_SIZE = 256


def find_best_overlap(
    probes: DataFrame,
    candidates: DataFrame,
    probe_id: str,
    shard_size: int = 32_768,
    list_size: int = 1_024,
) -> DataFrame:
    """Return each ``probe_id`` with its best ``candidate`` and their ``overlap``.

    Both inputs need non-null ``group``, ``terms`` (a sorted array of distinct values) and ``day``
    columns. A probe is compared with the candidates in its group dated on or before its own day,
    and is omitted if there are none. ``candidate`` is a struct. Ties on overlap are broken by the
    latest day, then the greatest struct. Groups with more than ``list_size`` distinct candidates
    use the sharded search. Neither ``list_size`` nor ``shard_size`` affects the result.
    """
    probes, candidates = probes.select(probe_id, *_SIGNATURE_COLUMNS), materialize(
        _deduplicate_candidates(candidates)
    )
    large_groups = (
        candidates.groupBy("group")
        .count()
        .filter(col("count") > list_size)
        .select("group")
    )
    if large_groups.isEmpty():
        return _search_lists(probes, candidates, probe_id)
    large_groups, probes = with_reliable_size(large_groups), materialize(probes)

    def filter_inputs(how: str) -> tuple[DataFrame, DataFrame, str]:
        filtered_probes = lookup_join(probes, large_groups, "group", how, probe_id)
        return (
            filtered_probes,
            lookup_join(candidates, large_groups, "group", how, "terms"),
            probe_id,
        )

    return _search_lists(*filter_inputs("left_anti")).union(
        _search_shards(*filter_inputs("left_semi"), shard_size)
    )


def _deduplicate_candidates(candidates: DataFrame) -> DataFrame:
    """Keep the greatest ``candidate`` per group, term set and day, matching the tie-break order."""
    return first_row_per_group(
        candidates, _SIGNATURE_COLUMNS, [desc("candidate")]
    ).select(*_SIGNATURE_COLUMNS, "candidate")


def _search_lists(probes: DataFrame, candidates: DataFrame, probe_id: str) -> DataFrame:
    def score_candidate(entry: Column) -> Column:
        overlap = size(array_intersect(entry["terms"], "terms")).alias("overlap")
        return struct(
            overlap, entry["day"].alias("day"), entry["candidate"].alias("candidate")
        )

    candidate_list = collect_list(struct("terms", "day", "candidate")).alias("offers")
    joined = lookup_join(
        probes,
        candidates.groupBy("group").agg(candidate_list),
        "group",
        "inner",
        probe_id,
    )
    eligible = F.filter("offers", lambda entry: entry["day"] <= col("day"))
    best_match = array_compact(array(array_max(transform(eligible, score_candidate))))
    return joined.select(probe_id, inline(best_match)).drop("day")


def _search_shards(
    probes: DataFrame, candidates: DataFrame, probe_id: str, shard_size: int
) -> DataFrame:
    shared_terms = _shared_terms(probes, candidates)

    def prune_terms(df: DataFrame, row_id: str) -> DataFrame:
        keyed = df.withColumn("set", _digest("group", "terms"))
        joined = lookup_join(keyed, shared_terms, "set", row_id=row_id)
        return joined.withColumn("terms", coalesce("shared", array())).select(
            df.columns
        )

    def collect_chunks(
        df: DataFrame, chunk_col: str, array_col: str, *extra_cols: str
    ) -> DataFrame:
        chunk_id = floor((col("rank") - 1) / shard_size).alias(chunk_col)
        entries = collect_list(struct("rank", "terms", "day", *extra_cols))
        return df.groupBy("group", chunk_id).agg(
            sort_array(entries, asc=False).alias(array_col)
        )

    probes = materialize(
        prune_terms(probes, probe_id).withColumn("probe", _digest(*_SIGNATURE_COLUMNS))
    )
    distinct_probes = add_row_numbers(
        probes.drop(probe_id).distinct(), ["group"], ["probe"], "rank"
    )
    ranked = add_row_numbers(
        _deduplicate_candidates(prune_terms(candidates, "day")),
        ["group"],
        ["day", "candidate"],
        "rank",
    )
    ranked = materialize(ranked)
    blocks = materialize(collect_chunks(distinct_probes, "block", "probes", "probe"))
    shards = collect_chunks(ranked, "shard", "offers")
    block_ids = with_reliable_size(blocks.select("group", "block"))
    tiles = lookup_join(shards, block_ids, "group", "inner", "shard").join(
        blocks, ["group", "block"]
    )
    # All tiles of a block run in the same task, so partial aggregation emits one row per probe.
    scores = tiles.select("probes", "offers").mapInArrow(
        _score_tiles, "probe binary, score long"
    )
    scores = materialize(scores.groupBy("probe").agg(F.max("score").alias("score")))
    best_ranks = lookup_join(probes, scores, "probe", "inner", probe_id).select(
        probe_id,
        expr(f"score div {_RANK_STRIDE}").cast("int").alias("overlap"),
        "group",
        (col("score") % _RANK_STRIDE).alias("rank"),
    )
    best_matches = lookup_join(best_ranks, ranked, ["group", "rank"], "inner", probe_id)
    return best_matches.select(probe_id, "overlap", "candidate")


def _shared_terms(probes: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return, per term ``set``, the ``shared`` terms used by both sides within its group."""
    combined = union_with_label("side", {"probe": probes, "candidate": candidates})
    term_sets = materialize(combined.select("side", "group", "terms").distinct())
    exploded = term_sets.withColumn("set", _digest("group", "terms")).withColumn(
        "term", explode("terms")
    )
    side_counts = exploded.groupBy("group", "term").agg(
        count_distinct("side").alias("n_sides")
    )
    shared = materialize(side_counts.filter(col("n_sides") == 2))
    filtered = lookup_join(exploded, shared, ["group", "term"], "left_semi", "set")
    return materialize(
        filtered.groupBy("set").agg(sort_array(collect_set("term")).alias("shared"))
    )


def _digest(*columns: str) -> Column:
    return unhex(md5(to_json(struct(*columns))))


def _score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, shard in zip(batch["probes"], batch["offers"]):
            ranks, terms, days = shard.values.flatten()
            candidate_terms = pc.list_flatten(terms).dictionary_encode()
            candidate_indices = _parent_indices(terms)
            for offset in range(0, len(block), _BATCH_SIZE):
                _, probe_terms, probe_days, probe_keys = block.values.slice(
                    offset, _BATCH_SIZE
                ).flatten()
                overlaps = _count_overlaps(
                    probe_terms, candidate_terms, candidate_indices, len(ranks)
                )
                overlaps[np.asarray(days) > np.asarray(probe_days)[:, None]] = -1
                # Shards are sorted by descending rank, so argmax breaks ties by highest rank.
                max_overlaps = overlaps.max(axis=1).astype(np.int64)
                scores = (
                    max_overlaps * _RANK_STRIDE
                    + np.asarray(ranks)[overlaps.argmax(axis=1)]
                )
                yield pa.record_batch({"probe": probe_keys, "score": scores}).filter(
                    max_overlaps >= 0
                )


def _count_overlaps(
    probe_terms: pa.Array,
    candidate_terms: pa.DictionaryArray,
    candidate_indices: np.ndarray,
    n_candidates: int,
) -> np.ndarray:
    """Return a probe-by-candidate matrix of shared term counts."""
    probe_codes = (
        pc.index_in(pc.list_flatten(probe_terms), candidate_terms.dictionary)
        .fill_null(-1)
        .to_numpy()
    )
    probe_indices = _parent_indices(probe_terms)
    candidate_codes = candidate_terms.indices.to_numpy()
    shared_codes = np.unique(probe_codes[probe_codes >= 0])
    overlaps = np.zeros((len(probe_terms), n_candidates), np.float32)
    for offset in range(0, len(shared_codes), _BATCH_SIZE):
        batch_codes = shared_codes[offset : offset + _BATCH_SIZE]
        candidate_matrix = _indicator_matrix(
            candidate_indices, candidate_codes, n_candidates, batch_codes
        )
        overlaps += (
            _indicator_matrix(probe_indices, probe_codes, len(probe_terms), batch_codes)
            @ candidate_matrix.T
        )
    return overlaps


def _indicator_matrix(
    row_indices: np.ndarray, codes: np.ndarray, n_rows: int, vocabulary: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((n_rows, len(vocabulary)), np.float32)
    mask = np.isin(codes, vocabulary)
    matrix[row_indices[mask], np.searchsorted(vocabulary, codes[mask])] = 1
    return matrix


def _parent_indices(lists: pa.Array) -> np.ndarray:
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())
