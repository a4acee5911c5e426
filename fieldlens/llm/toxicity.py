"""Toxicity scoring by k-nearest-neighbour voting, using exact TF-IDF cosine similarity.

A toxic text is mostly ordinary words, so full-text neighbours share its topic rather than its tone.
Each labelled example is therefore indexed only by its *cues*: the words associated with the toxic
label. The text being scored keeps all its words, so a cue carries less weight in a long text than
in a short one, and clean examples that use a cue harmlessly lower the score.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    ln,
    sequence,
    sort_array,
    sqrt,
    tanh,
    transform,
    when,
    xxhash64,
)

from fieldlens.functions.arrays import bind_once
from fieldlens.functions.text import tokens
from fieldlens.llm import ragged
from fieldlens.llm.batches import describe_texts
from fieldlens.llm.block_max import BlockMaxIndex, SparseRows
from fieldlens.llm.frames import stratified_sample
from fieldlens.llm.learning import fit_logistic
from fieldlens.llm.words import (
    TokenizedTexts,
    most_common_words,
    count_words,
    with_word_sum,
)
from fieldlens.sources.scratch import materialize, scratch_folder, scratch_scope

# A cue must be at least this many times as frequent in toxic examples as in clean ones.
MIN_LIFT = 8
# Minimum G statistic for a cue (p = 0.001), regardless of how few words are tested.
MIN_SIGNIFICANCE = 10.83
# Number of pairs of smallest shingle hashes used to detect near-duplicate examples.
_N_MINHASH_PAIRS = 8
# Temporary columns for the in-vocabulary and out-of-vocabulary (OOV) parts of a squared norm.
_LISTED = "_listed_square"
_UNLISTED = "_unlisted_square"


@dataclass(frozen=True)
class TfIdf:
    """TF-IDF weighting by ``(1 + ln count) * idf``. The first ``n_cues`` words are the cues.

    ``idf`` has a trailing 0 for all OOV words. Their contribution to the norm comes from a join.
    """

    words: pa.Array
    idf: np.ndarray
    n_cues: int
    n_docs: int

    def cue_vectors(self, texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
        """Return the cue components of each text's in-vocabulary unit vector, sorted by cue index.

        Also returns the squared norm of each vector before normalization.
        """
        tokenized = TokenizedTexts.of(texts)
        rows, codes, counts = tokenized.bags()
        terms = tokenized.places_in(self.words)[codes].astype(np.int64)
        weights = (1 + np.log(counts)) * self.idf[terms]
        norms = np.sqrt(np.bincount(rows, weights * weights, len(texts)))
        cue_idx = np.flatnonzero((terms >= 0) & (terms < self.n_cues))
        cue_idx = cue_idx[np.lexsort((terms[cue_idx], rows[cue_idx]))]
        offsets = ragged.lengths_to_offsets(
            np.bincount(rows[cue_idx], minlength=len(texts))
        )
        normalized = (weights[cue_idx] / norms[rows[cue_idx]]).round(12)
        return SparseRows(terms[cue_idx], normalized, offsets), norms * norms

    def unlisted_bags(
        self, tokenized: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return OOV word counts for texts with a cue. Other texts have cosine 0 whatever their norm."""
        terms = tokenized.places_in(self.words)
        is_cue = (terms >= 0) & (terms < self.n_cues)
        rows, codes, counts = tokenized.bags(terms < 0)
        has_cue = np.isin(
            rows, ragged.parent_indices(tokenized.offsets)[is_cue[tokenized.codes]]
        )
        return rows[has_cue], codes[has_cue], counts[has_cue]


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN index of examples, with their ``ids``, ``labels`` and the vote calibration.

    ``frequencies`` is the persisted document frequency table, with ``n_docs`` for every ``word``.
    """

    weighting: TfIdf
    index: BlockMaxIndex
    ids: np.ndarray
    labels: np.ndarray
    k: int
    calibration: np.ndarray
    frequencies: DataFrame | None

    def describe(self, texts: pa.Array) -> dict:
        """Compute raw scores, cues and evidence for a batch of texts, ignoring OOV words.

        ``score`` is the weighted sum of the votes; :func:`score_toxicity` turns it into a probability.
        """
        vectors, squared_norms = self.weighting.cue_vectors(texts)
        neighbors, cosines = self.index.search(vectors, self.k)
        votes = _weighted_votes(neighbors, cosines, self.labels)
        found = neighbors >= 0
        evidence = pa.StructArray.from_arrays(
            [self.ids[neighbors[found]], self.labels[neighbors[found]], cosines[found]],
            ["example_id", "toxic", "cosine"],
        )
        return {
            _LISTED: squared_norms,
            "score": votes @ self.calibration[1:],
            "cues": ragged.to_lists(
                self.weighting.words.take(vectors.terms), vectors.offsets
            ),
            "evidence": ragged.to_lists(
                evidence, ragged.lengths_to_offsets(found.sum(axis=1))
            ),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    text: str = "text",
    doc_id: str = "doc_id",
    label: str = "toxic",
    k: int = 15,
    max_examples: int = 20_000,
    max_words: int = 65_536,
) -> ToxicityModel:
    """Index a bounded sample of the labelled ``docs`` and calibrate the votes of ``k`` neighbours.

    ``labels`` has an integer ``doc_id`` and a ``label`` of 0 or 1. Null ids and labels are ignored,
    identical texts are deduplicated, and conflicting labels resolve to toxic. About half of
    ``max_examples`` is sampled from each class by a hash of the text, and near duplicates are then
    dropped from the sample. The calibration is fitted on leave-one-out votes, reweighted to the
    true class sizes.

    Document frequencies are computed over all ``docs`` and persisted in the shared scratch folder.
    Those of the cues and the ``max_words`` most frequent words are sent to every task and the rest
    are joined, so ``max_words`` does not affect the result. Every word associated with toxicity in
    the examples is a cue. Every score is 0 if no example is toxic, and 1 if all of them are.
    """
    texts = docs.select(col(doc_id).cast("long").alias("id"), col(text).alias("text"))
    binary_labels = labels.select(
        col(doc_id).alias("id"), (col(label).cast("int") > 0).alias("toxic")
    )
    frequencies_path = scratch_folder(docs.sparkSession, "frequencies")
    with scratch_scope(docs.sparkSession):
        sample, population_sizes = _sample_examples(texts, binary_labels, max_examples)
        sample_sizes = _count_by_class(sample)
        labeled = _join_labels(texts, sample, "left")
        word_counts = count_words(
            labeled.withColumn("clean", ~col("toxic")), "toxic", "clean"
        )
        word_counts.write.parquet(frequencies_path)
        word_counts = docs.sparkSession.read.schema(word_counts.schema).parquet(
            frequencies_path
        )
        tfidf = _fit_tfidf(word_counts, texts.count(), sample_sizes, max_words)
        frequencies = word_counts.select("word", "n_docs")
        examples = labeled.filter(col("toxic").isNotNull())
        ids, is_toxic, vectors = _collect_example_vectors(examples, tfidf, frequencies)

    index = BlockMaxIndex(_normalize_rows(vectors), tfidf.n_cues)
    if sample_sizes.all():
        votes = _weighted_votes(*_leave_one_out_neighbors(index, vectors, k), is_toxic)
        calibration = fit_logistic(
            votes, is_toxic, (population_sizes / sample_sizes)[is_toxic.astype(int)]
        )
    else:
        calibration = np.array([np.inf if is_toxic.any() else -np.inf, 0, 0])
    return ToxicityModel(tfidf, index, ids, is_toxic, k, calibration, frequencies)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic, and the columns that explain it.

    ``cues`` lists the text's cue words. ``evidence`` lists up to k neighbours that voted
    (``example_id``, ``toxic``, ``cosine``), nearest first with ties broken by id. A text without
    cues, such as a null or empty one, has no neighbours and gets the base rate for such texts.
    Duplicate rows are preserved and get the same score.
    """
    evidence_type = "array<struct<example_id: long, toxic: boolean, cosine: double>>"
    fields = (
        f"{_LISTED} double, score double, cues array<string>, evidence {evidence_type}"
    )
    describe = replace(model, frequencies=None).describe
    scored = _with_oov_weights(
        docs, text, model.weighting, model.frequencies, describe, fields
    )

    # OOV words scale all of a text's cosines by the same factor, so its neighbours are unchanged
    # and its votes scale by the square root of that factor.
    def rescale_cosine(neighbor: Column) -> Column:
        return neighbor.withField(
            "cosine", neighbor["cosine"] * _in_vocabulary_norm_ratio()
        )

    logit = float(model.calibration[0]) + col("score") * sqrt(
        _in_vocabulary_norm_ratio()
    )
    output_cols = {
        "score": 0.5 + 0.5 * tanh(0.5 * logit),
        "evidence": transform("evidence", rescale_cosine),
    }
    return scored.withColumns(output_cols).drop(_LISTED, _UNLISTED)


def _with_oov_weights(
    docs: DataFrame,
    text: str,
    tfidf: TfIdf,
    frequencies: DataFrame,
    describe: Callable[[pa.Array], dict],
    fields: str,
) -> DataFrame:
    """Add the ``fields`` computed by ``describe`` and the sum of squared weights of the OOV words.

    Words not seen during training have a document frequency of 0.
    """
    idf = 1 + ln((1 + tfidf.n_docs) / (1 + coalesce("n_docs", lit(0))))
    squared_weight = ((1 + ln("count")) * idf) ** 2
    select_oov_words = tfidf.unlisted_bags
    add_fields = partial(describe_texts, text=text, describe=describe, fields=fields)
    return with_word_sum(
        docs,
        text,
        _UNLISTED,
        select_oov_words,
        frequencies,
        squared_weight,
        add_fields,
        sparse=True,
    )


def _in_vocabulary_norm_ratio() -> Column:
    """Return the norm of a text's in-vocabulary vector divided by the norm of its full vector."""
    squared_norm = col(_LISTED)
    return when(
        squared_norm > 0, sqrt(squared_norm / (squared_norm + col(_UNLISTED)))
    ).otherwise(1.0)


def _join_labels(texts: DataFrame, sample: DataFrame, how: str) -> DataFrame:
    join_condition = (col("id") == col("example")) & (xxhash64("text") == col("draw"))
    return texts.join(broadcast(sample), join_condition, how)


def _count_by_class(examples: DataFrame) -> np.ndarray:
    return np.array(examples.agg(count_if(~col("toxic")), count_if("toxic")).first())


def _sample_examples(
    texts: DataFrame, labels: DataFrame, limit: int
) -> tuple[DataFrame, np.ndarray]:
    """Return a sample of at most ``limit`` examples and the clean and toxic counts before sampling."""
    resolved_labels = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    distinct_examples = materialize(
        texts.select("id", xxhash64("text").alias("draw"))
        .distinct()
        .join(resolved_labels, "id")
        .groupBy("draw")
        .agg(F.min("id").alias("example"), F.max("toxic").alias("toxic"))
    )
    sample = stratified_sample(distinct_examples, "toxic", limit // 2, limit)
    return _drop_near_duplicate_examples(texts, sample), _count_by_class(
        distinct_examples
    )


def _drop_near_duplicate_examples(texts: DataFrame, sample: DataFrame) -> DataFrame:
    """Drop examples that share a MinHash pair with an earlier example of the same class.

    Otherwise, many variants of one toxic text would turn every rare word in it into a cue.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(F.size(words) - 3, lit(0)))
        return transform(
            starts, lambda i: xxhash64(*(get(words, i + n) for n in range(3)))
        )

    def hash_pairs(hashes: Column) -> Column:
        min_hashes = F.slice(hashes, 1, _N_MINHASH_PAIRS)
        return transform(
            min_hashes,
            lambda min_hash, i: xxhash64(min_hash, get(hashes, i + 1), "toxic"),
        )

    sketch = bind_once(
        sort_array(array_distinct(bind_once(tokens("text"), hash_shingles))), hash_pairs
    )
    sketch_keys = _join_labels(texts, sample, "inner").select(
        "draw", explode(sketch).alias("key")
    )
    sketch_keys = materialize(sketch_keys)
    first_per_key = broadcast(
        sketch_keys.groupBy("key").agg(F.min("draw").alias("first"))
    )
    duplicates = sketch_keys.join(first_per_key, "key").filter(
        col("draw") > col("first")
    )
    return materialize(sample.join(broadcast(duplicates), "draw", "left_anti"))


def _fit_tfidf(
    word_counts: DataFrame, n_docs: int, sample_sizes: np.ndarray, max_words: int
) -> TfIdf:
    n_clean, n_toxic = (max(int(count), 1) for count in sample_sizes)
    significance = _g_statistic(n_clean, n_toxic)
    # Correct for multiple testing: the more words are tested, the higher the top score by chance.
    n_tested = word_counts.filter(col("toxic") > 2).count()
    threshold = max(MIN_SIGNIFICANCE, 2 * math.log(n_tested + 1))
    has_min_lift = col("toxic") / n_toxic >= MIN_LIFT * col("clean") / n_clean
    cue_counts = word_counts.filter(has_min_lift & (significance >= threshold)).sort(
        significance.desc(), "word"
    )
    cues = dict(cue_counts.select("word", "n_docs").collect())
    common_words = most_common_words(word_counts, "n_docs", max_words)

    vocabulary = cues | common_words
    idf = 1 + np.log((1 + n_docs) / (1 + np.array(list(vocabulary.values()))))
    return TfIdf(
        pa.array(list(vocabulary), pa.string()), np.append(idf, 0), len(cues), n_docs
    )


def _g_statistic(n_clean: int, n_toxic: int) -> Column:
    """Return Dunning's (1993) log-likelihood ratio, testing for equal word frequency in both classes."""

    def log_likelihood(count: Column, size: int) -> Column:
        capped_count = least(count, lit(size))
        terms = [
            when(n > 0, n * ln(n / size)).otherwise(0)
            for n in (capped_count, size - capped_count)
        ]
        return terms[0] + terms[1]

    clean, toxic = col("clean"), col("toxic")
    unpooled = log_likelihood(clean, n_clean) + log_likelihood(toxic, n_toxic)
    return 2 * (unpooled - log_likelihood(clean + toxic, n_clean + n_toxic))


def _collect_example_vectors(
    examples: DataFrame, tfidf: TfIdf, frequencies: DataFrame
) -> tuple[np.ndarray, np.ndarray, SparseRows]:
    """Collect the ids, labels and cue vectors of the bounded sample to the driver, sorted by id."""

    def vectorize(texts: pa.Array) -> dict:
        (terms, weights, offsets), squared_norms = tfidf.cue_vectors(texts)
        return {
            "terms": ragged.to_lists(terms, offsets),
            "weights": ragged.to_lists(weights, offsets),
            _LISTED: squared_norms,
        }

    examples = materialize(examples.select("id", "draw", "toxic", "text"))
    fields = f"terms array<long>, weights array<double>, {_LISTED} double"
    vectors = _with_oov_weights(examples, "text", tfidf, frequencies, vectorize, fields)
    weights = transform(
        "weights", lambda weight: F.round(weight * _in_vocabulary_norm_ratio(), 12)
    )
    vectors = vectors.select("id", "draw", "toxic", "terms", weights.alias("weights"))
    table = vectors.dropDuplicates(["draw"]).toArrow()
    table = table.sort_by([("id", "ascending"), ("draw", "ascending")])
    terms, offsets = ragged.from_lists(table["terms"].combine_chunks())
    weights, _ = ragged.from_lists(table["weights"].combine_chunks())
    return (
        table["id"].to_numpy(),
        table["toxic"].to_numpy(),
        SparseRows(terms, weights, offsets),
    )


def _normalize_rows(vectors: SparseRows) -> SparseRows:
    rows = ragged.parent_indices(vectors.offsets)
    norms = np.sqrt(np.bincount(rows, vectors.weights**2))
    return vectors._replace(weights=(vectors.weights / norms[rows]).round(9))


def _leave_one_out_neighbors(
    index: BlockMaxIndex, vectors: SparseRows, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest neighbours of each example, excluding the example itself."""
    neighbors, cosines = index.search(vectors, k + 1)
    is_self = neighbors == np.arange(len(neighbors))[:, None]
    keep_idx = np.argsort(is_self, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(neighbors, keep_idx, 1), np.take_along_axis(
        cosines, keep_idx, 1
    )


def _weighted_votes(
    neighbors: np.ndarray, cosines: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the toxic and clean vote strengths, weighting each neighbour by its cosine similarity."""
    is_toxic = np.append(labels, False)[neighbors]
    return np.sqrt(
        np.column_stack(
            [(cosines * mask).mean(axis=1) for mask in (is_toxic, ~is_toxic)]
        )
    )
