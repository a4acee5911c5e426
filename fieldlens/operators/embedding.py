"""Text embeddings trained on the input corpus using latent semantic analysis (LSA).

Terms are hashed to a fixed number of features, so model size is bounded regardless of corpus size.
The leading singular vectors of the TF-IDF matrix are computed by subspace iteration (Halko,
Martinsson and Tropp, 2011). Each iteration takes one scan and one aggregation by feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, pmod, size

from fieldlens.operators.matrices import to_list_column, normalize_rows

N_FEATURES = 2**16

_N_OVERSAMPLES = 16
_DOCUMENT_BATCH_SIZE = 512


@dataclass(frozen=True)
class TextEmbedding:
    """LSA model with an ``idf`` weight and a ``basis`` row for each sorted, hashed corpus feature."""

    features: np.ndarray
    idf: np.ndarray
    basis: np.ndarray

    @classmethod
    def fit(
        cls, documents_df: DataFrame, n_components: int, n_iter: int = 3, seed: int = 0
    ) -> TextEmbedding:
        """Fit a model with ``n_components`` dimensions on the array column ``terms``."""
        hashed_df = documents_df.filter(size("terms") > 0).select(_hash_terms())
        doc_features_df = hashed_df.select(
            explode(array_distinct("features")).alias("feature")
        )
        doc_freqs = (
            doc_features_df.groupBy("feature").count().toArrow().sort_by("feature")
        )
        idf = np.log((1 + hashed_df.count()) / doc_freqs["count"].to_numpy())
        initial_basis = np.random.default_rng(seed).normal(
            size=(len(idf), n_components + _N_OVERSAMPLES)
        )
        model = cls(doc_freqs["feature"].to_numpy(), idf, initial_basis)
        for _ in range(n_iter if len(idf) else 0):
            singular_vectors, singular_values, _ = np.linalg.svd(
                model._pull(hashed_df), full_matrices=False
            )
            model = cls(
                model.features,
                idf,
                singular_vectors * (singular_values > 1e-9 * singular_values[0]),
            )
        # Zero-pad, since a corpus with few distinct terms yields fewer components than requested.
        basis = np.pad(model.basis, ((0, 0), (0, n_components)))[:, :n_components]
        return cls(model.features, idf, basis)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> TextEmbedding:
        """Load a model from the output of :meth:`to_table` (at most ``N_FEATURES`` rows)."""
        arrow_table = model_df.toArrow().sort_by("feature")
        basis = (
            pc.list_flatten(arrow_table["basis"])
            .to_numpy()
            .reshape(len(arrow_table), -1 if len(arrow_table) else 0)
        )
        return cls(
            arrow_table["feature"].to_numpy(), arrow_table["idf"].to_numpy(), basis
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the model as a DataFrame with one row per feature."""
        columns = {
            "feature": self.features,
            "idf": self.idf,
            "basis": to_list_column(self.basis),
        }
        return spark.createDataFrame(pa.table(columns))

    def transform(self, documents_df: DataFrame) -> DataFrame:
        """Replace ``terms`` with a unit-length ``embedding``, null if no term is in vocabulary."""
        passthrough_df = documents_df.drop("terms")
        broadcast_model = documents_df.sparkSession.sparkContext.broadcast(vars(self))

        def embed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = TextEmbedding(**broadcast_model.value)
            for chunk, feature_indices, tfidf in model._weighted(batches):
                vectors = normalize_rows(tfidf @ model.basis[feature_indices]).astype(
                    np.float32
                )
                embedding = pc.if_else(
                    vectors.any(axis=1), to_list_column(vectors), None
                )
                yield chunk.drop_columns("features").append_column(
                    "embedding", embedding
                )

        hashed_df = documents_df.select(*passthrough_df.columns, _hash_terms())
        return hashed_df.mapInArrow(
            embed, f"{passthrough_df.schema.toDDL()}, embedding array<float>"
        )

    def _pull(self, hashed_df: DataFrame) -> np.ndarray:
        """Compute ``X.T @ X @ basis``, one power iteration step on the TF-IDF matrix ``X``."""
        broadcast_model = hashed_df.sparkSession.sparkContext.broadcast(vars(self))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = TextEmbedding(**broadcast_model.value)
            product = np.zeros_like(model.basis)
            for _, feature_indices, tfidf in model._weighted(batches):
                product[feature_indices] += tfidf.T @ (
                    tfidf @ model.basis[feature_indices]
                )
            nonzero_rows = np.flatnonzero(product.any(axis=1))
            yield pa.record_batch(
                {"row": nonzero_rows, "sums": to_list_column(product[nonzero_rows])}
            )

        n_cols = self.basis.shape[1]
        sums = array(*(F.sum(col("sums")[i]) for i in range(n_cols))).alias("sums")
        partial_sums_df = hashed_df.mapInArrow(
            multiply, "row bigint, sums array<double>"
        )
        totals = partial_sums_df.groupBy("row").agg(sums).toArrow()
        result = np.zeros_like(self.basis)
        result[totals["row"].to_numpy()] = (
            pc.list_flatten(totals["sums"]).to_numpy().reshape(-1, n_cols)
        )
        return result

    def _weighted(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each chunk of documents with its feature indices and its TF-IDF matrix over them."""
        for batch in batches:
            for start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
                chunk = batch.slice(start, _DOCUMENT_BATCH_SIZE)
                features = pc.list_flatten(chunk["features"]).to_numpy()
                in_vocabulary = np.isin(features, self.features)
                doc_indices = pc.list_parent_indices(chunk["features"]).to_numpy()[
                    in_vocabulary
                ]
                vocab_indices = np.searchsorted(self.features, features[in_vocabulary])
                feature_indices, col_indices = np.unique(
                    vocab_indices, return_inverse=True
                )
                term_counts = np.zeros((len(chunk), len(feature_indices)))
                np.add.at(term_counts, (doc_indices, col_indices), 1)
                yield chunk, feature_indices, normalize_rows(
                    np.sqrt(term_counts) * self.idf[feature_indices]
                )


def _hash_terms() -> Column:
    return F.transform("terms", lambda term: pmod(F.hash(term), N_FEATURES)).alias(
        "features"
    )
