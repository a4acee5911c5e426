"""Document scoring by masked pseudo-log-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. The model is trained on
the full corpus by iterative parameter mixing: each task trains a replica on its own partition, and
the replicas are averaged after each pass (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    exp,
    inline,
    lit,
    ln,
    md5,
    pmod,
    struct,
    substring,
    try_divide,
    unhex,
    xxhash64,
)

from fieldlens.llm import ragged
from fieldlens.llm.batches import map_text_blocks
from fieldlens.llm.frames import null_to_empty, with_struct_fields
from fieldlens.llm.window_network import Trainer, WindowNetwork
from fieldlens.llm.words import TokenizedTexts, most_common_words, count_words
from fieldlens.sources.scratch import materialize

# Out-of-vocabulary (OOV) words, which are too rare for their own weights, are bucketed by last byte.
_N_SUFFIX_BUCKETS = 256
# Where each pass of an epoch ends, in sixteenths of the documents. The early passes are short, so
# the replicas agree on a direction before they train independently for longer.
_PASS_ENDS = (1, 4, 16)
_N_SHARDS = 256
# Words are sorted by class within each batch, so larger batches need fewer weights per pass.
_SCORING_BATCH_SIZE = 2**19


@dataclass(frozen=True)
class MaskedModel:
    """A masked language model: the network, its parameters and its vocabulary.

    ``counts`` is the materialized table of every ``word`` and its frequency ``n_uses``. An
    out-of-vocabulary (OOV) word gets the fraction ``n_uses / (rare_uses + 1)`` of its suffix
    bucket's probability; the extra count reserves probability for unseen words.
    """

    network: WindowNetwork
    parameters: np.ndarray
    vocabulary: pa.Array
    rare_uses: np.ndarray
    counts: DataFrame | None

    def tokens(self, words: TokenizedTexts) -> np.ndarray:
        """Return the token id of each distinct word. Suffix buckets precede the vocabulary ids."""
        indices = words.places_in(self.vocabulary)
        return np.where(
            indices < 0, _last_bytes(words.distinct), indices + _N_SUFFIX_BUCKETS
        )

    def describe(self, texts: pa.Array) -> dict:
        """Return each text's token count, log-likelihood and OOV words.

        The log-likelihood assumes that every OOV word has a corpus frequency of 1.
        """
        distinct_tokens = self.tokens(words := TokenizedTexts.of(texts))
        tokens = distinct_tokens.take(words.codes)
        offsets = words.offsets
        padded, positions = self.network.padded(tokens, offsets)
        scores = np.where(
            tokens < _N_SUFFIX_BUCKETS,
            -np.log1p(self.rare_uses).take(tokens, mode="clip"),
            0,
        )
        for start in range(0, len(positions), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            scores[batch] += self.network.log_probabilities(
                self.parameters, padded, positions[batch]
            )
        counts = np.diff(offsets)
        totals = np.bincount(
            ragged.parent_indices(offsets), scores, len(counts)
        ).astype(np.float64)
        rows, codes, oov_counts = words.bags(distinct_tokens < _N_SUFFIX_BUCKETS)
        bags = pa.StructArray.from_arrays(
            [words.distinct.take(codes), oov_counts], ["word", "count"]
        )
        oov_words = ragged.to_lists(bags, rows.searchsorted(np.arange(len(offsets))))
        return {"n_tokens": counts, "log_likelihood": totals, "unlisted": oov_words}


def train_masked_model(
    docs: DataFrame,
    text: str = "text",
    network: WindowNetwork = WindowNetwork(),
    epochs: int = 1,
    batch_size: int = 4096,
    learning_rate: float = 0.01,
    seed: int = 0,
    min_count: int = 20,
) -> MaskedModel:
    """Build a vocabulary from ``docs`` and train a model on every word once per epoch.

    Every word that occurs at least ``min_count`` times gets its own token and weights, with no cap
    on the vocabulary size; rarer words fill any remaining output slots of the network. The driver
    and each task hold these weights in memory, about 200 bytes per word. The full word counts stay
    in shared storage.

    Task retries are deterministic, but partitioning the same rows differently gives a slightly
    different model. Null texts are treated as empty and duplicate rows are not removed. If the
    corpus has no words, the token distribution is roughly uniform.
    """
    if network.side**2 <= _N_SUFFIX_BUCKETS:
        raise ValueError(f"the network needs more than {_N_SUFFIX_BUCKETS} tokens")
    texts = docs.select(col(text).alias("text"))
    model = _init_model(texts, network, min_count, seed)
    # Every replica shuffles all its weights for averaging, so run one per core, not one per file.
    texts = texts.coalesce(docs.sparkSession.sparkContext.defaultParallelism)
    for epoch in range(epochs):
        bucket = pmod(xxhash64("text", lit(seed + epoch)), lit(_PASS_ENDS[-1]))
        for start, stop in zip((0, *_PASS_ENDS), _PASS_ENDS):
            subset = texts.filter(bucket.isin(*range(start, stop)))
            averaged = _train_and_average(
                subset, model, batch_size, learning_rate, seed + epoch
            )
            model = replace(model, parameters=averaged)
    return model


def score_documents(
    docs: DataFrame, model: MaskedModel, text: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (summed over all words) and ``perplexity`` columns.

    Words are lowercased runs of letters and digits, and logarithms are natural. Perplexity is
    ``exp(-log_likelihood / n_tokens)``; lower values mean a text is more like the training corpus.
    A null text, or one without words, has 0 tokens, a log-likelihood of 0 and a null perplexity.
    Duplicate rows are preserved.
    """
    key_col, score_col = (f"_{uuid.uuid4().hex}" for _ in range(2))
    keyed = docs.withColumn(key_col, unhex(md5(null_to_empty(text))))
    texts = keyed.select(col(key_col).alias("digest"), col(text).alias("text"))
    # Materialize to separate the join from the aggregation. Otherwise Spark cannot split the skewed
    # join partitions caused by heavily duplicated texts.
    scores = materialize(_score_texts(texts, model))
    perplexity = exp(try_divide(-col("log_likelihood"), col("n_tokens")))
    fields = struct("n_tokens", "log_likelihood", perplexity.alias("perplexity"))
    scored = keyed.join(
        scores.select("digest", fields).toDF(key_col, score_col), key_col, "left"
    )
    return with_struct_fields(scored, col(score_col)).drop(key_col, score_col)


def _score_texts(texts: DataFrame, model: MaskedModel) -> DataFrame:
    """Return one row per ``digest`` with its ``n_tokens`` and ``log_likelihood``.

    The inference pass also emits the OOV words. Their frequencies are joined on ``word``, so the
    counts table does not have to fit in memory.
    """
    task_model = replace(model, counts=None)

    def score_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks:
            yield pa.record_batch(
                {"digest": block["digest"], **task_model.describe(block["text"])}
            )

    fields = "n_tokens long, log_likelihood double, unlisted array<struct<word string, count long>>"
    scores = map_text_blocks(texts, score_partition, f"digest binary, {fields}")
    # Deduplicate by digest so that the words of duplicate texts are counted only once.
    min_score = F.min(struct("n_tokens", "log_likelihood", "unlisted")).alias("one")
    scores = materialize(
        scores.groupBy("digest").agg(min_score).select("digest", "one.*")
    )
    # Words seen once need no correction: like unseen words, they contribute log(1) = 0.
    repeated_words = model.counts.filter(col("n_uses") > 1)
    oov_words = scores.select("digest", inline("unlisted")).join(repeated_words, "word")
    corrections = oov_words.select(
        "digest", (col("count") * ln("n_uses")).alias("log_likelihood")
    )
    terms = scores.drop("unlisted").unionByName(corrections, allowMissingColumns=True)
    sums = [F.sum(name).alias(name) for name in ("n_tokens", "log_likelihood")]
    return terms.groupBy("digest").agg(*sums)


def _last_bytes(words: pa.Array) -> np.ndarray:
    data, offsets = ragged.from_bytes(words)
    return data[offsets[1:] - 1]


def _init_model(
    texts: DataFrame, network: WindowNetwork, min_count: int, seed: int
) -> MaskedModel:
    last_byte = conv(F.hex(substring(col("word").cast("binary"), -1, 1)), 16, 10).cast(
        "int"
    )
    word_counts = materialize(count_words(texts).select("word", "n_uses"))
    n_bins = network.side**2 - _N_SUFFIX_BUCKETS
    frequent = word_counts.filter(col("n_uses") >= min_count).toArrow()
    if len(frequent) < n_bins:
        top_words = most_common_words(word_counts, "n_uses", n_bins)
        frequent = pa.table(
            [list(top_words), list(top_words.values())], schema=frequent.schema
        )
    frequent = frequent.sort_by([("n_uses", "descending"), ("word", "ascending")])
    vocabulary = frequent["word"].combine_chunks()
    frequencies = frequent["n_uses"].to_numpy()

    sizes = (1,) * _N_SUFFIX_BUCKETS + _frequency_bin_sizes(frequencies, n_bins)
    network = replace(network, sizes=sizes)
    counts = np.zeros(network.n_tokens)
    for bucket, count in word_counts.groupBy(last_byte).agg(F.sum("n_uses")).collect():
        counts[bucket] = count
    counts[_N_SUFFIX_BUCKETS : _N_SUFFIX_BUCKETS + len(frequencies)] = frequencies
    counts[:_N_SUFFIX_BUCKETS] -= np.bincount(
        _last_bytes(vocabulary), frequencies, _N_SUFFIX_BUCKETS
    )
    parameters = network.initial_parameters(counts, seed)
    return MaskedModel(
        network, parameters, vocabulary, counts[:_N_SUFFIX_BUCKETS], word_counts
    )


def _frequency_bin_sizes(frequencies: np.ndarray, n_bins: int) -> tuple[int, ...]:
    """Split words, most frequent first, into bins of similar total frequency and return the sizes.

    Frequent words land in small bins, which gives them short paths in the hierarchical softmax.
    """
    cumulative = ragged.lengths_to_offsets(frequencies)
    start = 0
    sizes = []
    for remaining_bins in range(n_bins, 0, -1):
        stop = start + 1
        if len(frequencies) - start > remaining_bins:
            target = (
                cumulative[start]
                + (cumulative[-1] - cumulative[start]) // remaining_bins
            )
            stop = max(stop, int(np.searchsorted(cumulative, target, "right")) - 1)
        sizes.append(stop - start)
        start = stop
    return tuple(sizes)


def _train_and_average(
    texts: DataFrame,
    model: MaskedModel,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train one replica per partition and average their parameters, weighted by token count."""
    model = replace(model, counts=None)

    def train_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(model.network, model.parameters.copy())
        rng, n_tokens = np.random.default_rng(seed), 0
        for block in blocks:
            words = TokenizedTexts.of(block["text"])
            tokens = model.tokens(words).take(words.codes)
            padded, positions = model.network.padded(tokens, words.offsets)
            positions, n_batches = rng.permutation(positions), -(
                -len(positions) // batch_size
            )
            for batch in (positions[i::n_batches] for i in range(n_batches)):
                trainer.step(padded, batch, learning_rate * len(batch) / batch_size)
            n_tokens += len(positions)
        if n_tokens:
            for shard, weights in enumerate(
                np.array_split(trainer.parameters, _N_SHARDS)
            ):
                yield _shards_to_batch({shard: (n_tokens, weights)})

    # Serialize the weights as binary so that Spark does not convert them element by element.
    schema = "shard int, n_tokens long, weights binary"
    trained = map_text_blocks(texts, train_partition, schema)
    averaged = (
        trained.repartition("shard").mapInArrow(_average_shards, schema).toArrow()
    )
    if not len(averaged):
        return model.parameters
    return np.concatenate(
        [_weights(blob) for blob in averaged.sort_by("shard")["weights"]]
    )


def _average_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average each shard with a running weighted sum, so memory does not grow with task count."""
    sums: dict[int, tuple] = {}
    for batch in batches:
        shards = batch["shard"].to_pylist()
        counts = batch["n_tokens"].to_pylist()
        for shard, count, weights in zip(shards, counts, batch["weights"]):
            n_tokens, total = sums.get(shard, (0, 0))
            sums[shard] = n_tokens + count, total + np.float64(count) * _weights(
                weights
            )
    if sums:
        yield _shards_to_batch(
            {
                shard: (n_tokens, total / n_tokens)
                for shard, (n_tokens, total) in sums.items()
            }
        )


def _shards_to_batch(shards: dict[int, tuple[int, np.ndarray]]) -> pa.RecordBatch:
    counts, weights = zip(*shards.values())
    columns = {
        "shard": pa.array(list(shards), pa.int32()),
        "n_tokens": pa.array(counts, pa.int64()),
        "weights": pa.array(
            [w.astype(np.float32).tobytes() for w in weights], pa.binary()
        ),
    }
    return pa.record_batch(columns)


def _weights(blob: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(blob.as_buffer(), np.float32)
