"""Exact top-k dot products of sparse vectors using a block-max index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from fieldlens.llm import ragged

# Queries run in batches of about this many terms, which bounds the postings read at once.
_TERM_BATCH_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-12


class SparseRows(NamedTuple):
    """CSR-format vectors with positive ``weights``; row i spans ``offsets[i]:offsets[i + 1]``."""

    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def take(self, rows: np.ndarray) -> SparseRows:
        """Select rows by index, in the given order."""
        starts = self.offsets[rows]
        stops = self.offsets[rows + 1]
        entries = ragged.expand_ranges(starts, stops)[1]
        offsets = ragged.lengths_to_offsets(stops - starts)
        return SparseRows(self.terms[entries], self.weights[entries], offsets)


class BlockMaxIndex:
    """Inverted index with posting lists split into row-aligned blocks that store their max weight.

    The maxima give an upper bound on the score of any row in a block. A search scores blocks in
    descending order of bound and stops at the first that cannot reach the k-th best score. Only
    (term, block) pairs that have postings are stored.
    """

    def __init__(self, vectors: SparseRows, n_terms: int, block_size: int = 64):
        nonempty = np.flatnonzero(np.diff(vectors.offsets))
        # Cluster rows by their highest-weight term to tighten the upper bounds.
        by_weight = np.lexsort(
            (-vectors.weights, ragged.parent_indices(vectors.offsets))
        )
        rows = nonempty[
            np.argsort(
                vectors.terms[by_weight[vectors.offsets[nonempty]]], kind="stable"
            )
        ]
        self.n_blocks = len(rows) // block_size + 1
        self._rows = np.full((self.n_blocks, block_size), -1)
        self._rows.flat[: len(rows)] = rows

        terms, weights, offsets = vectors.take(rows)
        blocks, slots = np.divmod(ragged.parent_indices(offsets), block_size)
        cells = terms * self.n_blocks + blocks
        order = np.argsort(cells, kind="stable")
        self._slots = slots[order]
        self._weights = weights[order]
        self._cells, cell_starts = np.unique(cells[order], return_index=True)
        self._starts = np.append(cell_starts, len(cells))
        self._maxima = np.maximum.reduceat(self._weights, cell_starts)
        self._term_starts = np.searchsorted(
            self._cells, np.arange(n_terms + 1) * self.n_blocks
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows and scores, best first, breaking ties by row index.

        Only rows that share a term with the query match; results are padded with row -1, score 0.
        """
        sizes = np.diff(queries.offsets)
        rows = np.full((len(sizes), k), -1)
        scores = np.zeros((len(sizes), k))
        nonempty = np.flatnonzero(sizes)
        for batch in ragged.slice_by_budget(sizes[nonempty], _TERM_BATCH_SIZE):
            query_ids = nonempty[batch]
            rows[query_ids], scores[query_ids] = self._search_group(
                queries.take(query_ids), k
            )
        return rows, scores

    def _search_group(
        self, queries: SparseRows, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = self._bounds(queries)
        rows = np.full((len(bounds), k), -1)
        scores = np.zeros((len(bounds), k))
        active = np.arange(len(bounds))
        for blocks in np.argsort(-bounds, axis=1).T:
            bound = bounds[active, blocks[active]]
            active = active[
                (bound > 0) & (bound + _ROUNDING_TOLERANCE >= scores[active, -1])
            ]
            if not len(active):
                break
            block_scores = self._score_blocks(queries.take(active), blocks[active])
            all_rows = np.hstack([rows[active], self._rows[blocks[active]]])
            all_scores = np.hstack([scores[active], block_scores])
            top_k = np.lexsort((all_rows, -all_scores))[:, :k]
            rows[active] = np.take_along_axis(all_rows, top_k, axis=1)
            scores[active] = np.take_along_axis(all_scores, top_k, axis=1)
        return rows, scores

    def _bounds(self, queries: SparseRows) -> np.ndarray:
        """Compute an upper bound on each query's score in each block."""
        starts = self._term_starts
        n_queries = len(queries.offsets) - 1
        entries, cells = ragged.expand_ranges(
            starts[queries.terms], starts[queries.terms + 1]
        )
        term_bounds = queries.weights[entries] * self._maxima[cells]
        query_ids = ragged.parent_indices(queries.offsets)[entries]
        flat_idx = query_ids * self.n_blocks + self._cells[cells] % self.n_blocks
        return np.bincount(flat_idx, term_bounds, n_queries * self.n_blocks).reshape(
            n_queries, -1
        )

    def _score_blocks(self, queries: SparseRows, blocks: np.ndarray) -> np.ndarray:
        """Compute each query's exact scores for the rows of its block from the block's postings."""
        query_ids = ragged.parent_indices(queries.offsets)
        block_size = self._rows.shape[1]
        cells = queries.terms * self.n_blocks + blocks[query_ids]
        starts, stops = self._starts[np.searchsorted(self._cells, [cells, cells + 1])]
        entries, postings = ragged.expand_ranges(starts, stops)
        products = queries.weights[entries] * self._weights[postings]
        flat_idx = query_ids[entries] * block_size + self._slots[postings]
        return np.bincount(flat_idx, products, len(blocks) * block_size).reshape(
            -1, block_size
        )
