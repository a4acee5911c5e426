"""Multi-index hashing (Norouzi, Punjani and Fleet, 2012) for exact k-NN search in Hamming space."""

from __future__ import annotations

import numpy as np

from fieldlens.llm import ragged

SEGMENT_BITS = 16
_KEYS_PER_SEGMENT = 1 << SEGMENT_BITS
# Queries are batched so that the worst-case number of keys or codes probed stays within this limit.
_MAX_BATCH_COST = 1 << 22


class MultiIndex:
    """An index of binary codes (rows of a byte matrix) with one hash table per 16-bit segment."""

    def __init__(self, codes: np.ndarray):
        self._segments = _segments(codes)
        self._rows = np.argsort(self._segments, axis=1, kind="stable")
        self._starts = [
            ragged.lengths_to_offsets(np.bincount(s, minlength=_KEYS_PER_SEGMENT))
            for s in self._segments
        ]
        self._taken = [np.diff(starts) > 0 for starts in self._starts]
        popcounts = np.bitwise_count(np.arange(_KEYS_PER_SEGMENT))
        self._flips = [
            np.flatnonzero(popcounts == radius) for radius in range(SEGMENT_BITS + 1)
        ]

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the distances and row indices of each query's ``k`` nearest codes.

        Ties are broken by row index.
        """
        n_codes = self._segments.shape[1]
        batch_size = max(1, _MAX_BATCH_COST // max(n_codes, _KEYS_PER_SEGMENT))
        results = [
            self._search_group(
                _segments(queries[start : start + batch_size]), min(k, n_codes)
            )
            for start in range(0, len(queries), batch_size)
        ]
        return np.divmod(np.concatenate(results), n_codes)

    def _search_group(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's ``k`` smallest sort keys, encoded as ``distance * n_codes + row``.

        Each step increases the search radius of one table by one bit. A code not found in steps 0
        to t differs in more than t bits, so a query can stop once its k-th distance is at most t.
        """
        n_tables, n_codes = self._segments.shape
        sentinel = (n_tables * SEGMENT_BITS + 1) * n_codes
        active = np.arange(queries.shape[1])
        top_k = np.full((len(active), k), sentinel)
        for step in range(n_tables * SEGMENT_BITS + 1):
            radius, table = divmod(step, n_tables)
            query_ids, rows = self._probe(table, queries[table, active], radius)
            query_ids = active[query_ids]
            distances = np.bitwise_count(
                queries.take(query_ids, 1) ^ self._segments.take(rows, 1)
            )
            sort_keys = distances.sum(axis=0, dtype=np.int64) * n_codes + rows
            improved = np.flatnonzero(sort_keys < top_k[query_ids, -1])
            # Deduplicate: a code is found once per table, first in the table where it is nearest.
            first_seen = improved[distances[:, improved].argmin(axis=0) == table]
            top_k = _merge_top_k(
                top_k, query_ids[first_seen], sort_keys[first_seen], sentinel + 1
            )
            active = active[top_k[active, -1] // n_codes > step]
            if not len(active):
                break
        return top_k

    def _probe(
        self, table: int, keys: np.ndarray, radius: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the key indices and rows whose segments differ in exactly ``radius`` bits."""
        masks = self._flips[radius]
        starts = self._starts[table]
        buckets = (keys[:, None] ^ masks).ravel()
        hits = np.flatnonzero(self._taken[table][buckets])
        hit_ids, positions = ragged.expand_ranges(
            starts[buckets[hits]], starts[buckets[hits] + 1]
        )
        return (hits // len(masks))[hit_ids], self._rows[table, positions]


def _segments(codes: np.ndarray) -> np.ndarray:
    """Split codes into 16-bit segments, returning an array of shape ``(n_segments, n_codes)``."""
    padded = np.pad(codes, ((0, 0), (0, codes.shape[1] % 2)))
    return np.ascontiguousarray(padded.view(np.uint16).T)


def _merge_top_k(
    top_k: np.ndarray, query_ids: np.ndarray, sort_keys: np.ndarray, stride: int
) -> np.ndarray:
    offsets = np.arange(len(top_k))[:, None] * stride
    merged = np.sort(
        np.concatenate([(offsets + top_k).ravel(), query_ids * stride + sort_keys])
    )
    return (
        merged[np.searchsorted(merged, offsets) + np.arange(top_k.shape[1])] - offsets
    )
