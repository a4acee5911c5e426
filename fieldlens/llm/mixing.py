"""Mixing sources to target weights by upsampling and downsampling their documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from fieldlens.llm.frames import null_to_empty, pack_rows, unpack_rows
from fieldlens.operators.joins import lookup_join
from fieldlens.operators.ranking import add_row_numbers
from fieldlens.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_RANDOM_RANGE = 1 << 53


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Null text has a count of 0."""
    return regexp_count(null_to_empty(text), lit(WORD_PATTERN)).cast("long")


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each source a ``weight`` from ``cycle``, round-robin in code point order, nulls last."""
    sources = materialize(docs.select(col(source).alias("name")).distinct())
    ranked = add_row_numbers(sources, [], [asc_nulls_last("name")], "place")
    weight = lit(list(map(float, cycle)))[((col("place") - 1) % len(cycle)).cast("int")]
    return ranked.select(col("name").alias(source), weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size`` and ``target`` in words, and the number of ``copies`` to emit.

    The budget, ``share`` times the total word count, is allocated in proportion to the ``weight``
    of each ``source`` in ``weights``. Targets are capped at ``max_repeats`` times the source size,
    and the excess is redistributed by weight among any sources still below their cap. A source's
    sampling rate is its target divided by its size. Each document gets ``floor(rate)`` copies, plus
    one more with probability equal to the fractional part of the rate.

    Sampling hashes the id and ``seed``, so it is deterministic across reruns and task retries. Rows
    with the same id share a random value, and rows with a null id are hashed by their text. A null
    source is treated like any other source, and a null text has size 0. A source with no words or
    no positive weight gets no copies. If a source has several weights, the maximum is used.
    """
    plan = _build_mix_plan(
        docs, weights, text, doc_id, source, share, max_repeats, seed
    )
    return unpack_rows(plan, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Emit each row of ``docs``, unchanged, the number of times computed by :func:`plan_mix`."""
    plan = _build_mix_plan(
        docs, weights, text, doc_id, source, share, max_repeats, seed
    )
    return unpack_rows(plan.select("row", explode(array_repeat(lit(0), "copies"))))


def source_targets(sources: DataFrame, share: float, max_repeats: float) -> DataFrame:
    """Add ``target`` and ``rate``, given one row per source with ``source_size`` and ``weight``.

    Uses water-filling: each iteration raises the words per unit of weight to redistribute the
    excess of the capped sources. An iteration costs one aggregation over the sources, and the loop
    ends when no additional source reaches its cap.
    """
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(size) * float(share) - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_budget / uncapped_weight)
        prev_n_capped = n_capped
    target = least(cap, weight * words_per_weight)
    rate = (
        when(size == 0, 0.0)
        .when(target == cap, float(max_repeats))
        .otherwise(target / size)
    )
    return sources.withColumns({"target": target, "rate": rate})


def _build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    text: str,
    doc_id: str,
    source: str,
    share: float,
    max_repeats: float,
    seed: int,
) -> DataFrame:
    # Wrap the source in a struct to make the join key null-safe.
    key = struct(col(source).cast("string").alias("name"))
    row_hash = xxhash64(doc_id, when(col(doc_id).isNull(), col(text)), lit(seed))
    rows = pack_rows(
        docs,
        key=key,
        size=word_count(text),
        draw=pmod(row_hash, lit(_RANDOM_RANGE)) / _RANDOM_RANGE,
    )
    weights = weights.groupBy(key.alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sizes = rows.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = sizes.join(weights, "key", "left")
    sources = sources.withColumn(
        "weight", greatest(nanvl("weight", lit(0.0)), lit(0.0))
    )
    rates = source_targets(materialize(sources), share, max_repeats)
    base_copies = floor("rate")
    copies = base_copies + (col("draw") < col("rate") - base_copies).cast("int")
    return lookup_join(rows, rates, "key", row_id="draw").withColumn(
        "copies", copies.cast("int")
    )
