"""NumPy helpers that the vector operators apply to each Arrow batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldlens.operators.ranking import SCORE_DECIMALS


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a float64 matrix."""
    flat = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


def as_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like :func:`as_matrix`, with each row L2-normalized."""
    return normalize_rows(as_matrix(vectors))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list array."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` largest values in each row, largest first."""
    k = min(k, values.shape[1])
    if k == 1:
        return values.argmax(axis=1, keepdims=True)
    indices = np.argpartition(values, -k, axis=1)[:, -k:]
    order = np.argsort(
        -np.take_along_axis(values, indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(indices, order, axis=1)


def top_k_pairs(
    cosines: np.ndarray, query_ids: pa.Array, ids: pa.Array, k: int
) -> pa.RecordBatch:
    """Return each query's top ``k`` items by cosine similarity, breaking ties by lowest id."""
    tie_break = pc.rank(ids).to_numpy() / (len(ids) + 1)
    columns = top_k_indices(np.rint(cosines * 10**SCORE_DECIMALS) - tie_break, k)
    rows = np.repeat(np.arange(len(cosines)), columns.shape[1])
    columns = columns.ravel()
    return pa.record_batch(
        [query_ids.take(rows), ids.take(columns), cosines[rows, columns]],
        names=["query_id", "id", "cosine"],
    )


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Regroup a stream of batches into batches of ``batch_size`` rows.

    A partial final batch is padded to full size with rows from the previous batch, if there is one.
    """
    previous = pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) >= batch_size:
            previous = pending[:batch_size]
            pending = pending[batch_size:]
            yield previous
    if pending is not None and len(pending):
        overlap = [] if previous is None else [previous[len(pending) :]]
        yield pa.concat_batches([*overlap, pending])
