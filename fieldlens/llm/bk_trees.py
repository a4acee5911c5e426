"""Burkhard-Keller (BK) trees over 64-bit fingerprints, batched in flat arrays.

Each edge is labelled with the Hamming distance between parent and child. By the triangle
inequality, a query at distance d from a node can only have matches within radius r in the
subtrees under edges d - r to d + r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fieldlens.llm import ragged

_EDGES_PER_NODE = 65
# Queries are batched until their trees total this many nodes, an upper bound on node visits.
_VISIT_BATCH_SIZE = 1 << 21


def build_trees(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one tree per non-empty list and return list-relative parent indices; 0 is the root."""
    roots = offsets[ragged.parent_indices(offsets)]
    parents = roots.copy()
    pending = np.flatnonzero(parents != np.arange(len(parents)))
    while len(pending):
        edges = _edge_keys(fingerprints, pending, parents[pending])
        _, first_idx, inverse = np.unique(edges, return_index=True, return_inverse=True)
        # The first node on each edge is inserted there; the others descend into its subtree.
        inserted = pending[first_idx][inverse]
        has_collision = inserted != pending
        pending = pending[has_collision]
        parents[pending] = inserted[has_collision]
    return parents - roots


class BkForest:
    """Search index over the trees built by :func:`build_trees`."""

    def __init__(
        self, fingerprints: np.ndarray, parents: np.ndarray, offsets: np.ndarray
    ):
        self._fingerprints = fingerprints
        self._offsets = offsets
        parents = parents + offsets[ragged.parent_indices(offsets)]
        children = np.flatnonzero(parents != np.arange(len(parents)))
        edges = _edge_keys(fingerprints, children, parents[children])
        order = np.argsort(edges)
        self._edges = edges[order]
        self._children = children[order]

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query, node) indices within ``radius``, from each query's own tree."""
        for batch in ragged.slice_by_budget(
            np.diff(self._offsets)[tree_ids], _VISIT_BATCH_SIZE
        ):
            query_ids = np.arange(batch.start, batch.stop)
            nodes = self._offsets[tree_ids[batch]]
            matches = []
            while len(query_ids):
                distances = _hamming_distances(
                    queries[query_ids], self._fingerprints[nodes]
                )
                is_match = distances <= radius
                matches.append((query_ids[is_match], nodes[is_match]))
                lower = nodes * _EDGES_PER_NODE + np.maximum(distances - radius, 0)
                upper = nodes * _EDGES_PER_NODE + np.minimum(
                    distances + radius + 1, _EDGES_PER_NODE
                )
                frontier_idx, edges = ragged.expand_ranges(
                    *np.searchsorted(self._edges, [lower, upper])
                )
                query_ids = query_ids[frontier_idx]
                nodes = self._children[edges]
            yield tuple(map(np.concatenate, zip(*matches)))


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def _edge_keys(
    fingerprints: np.ndarray, children: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    return parents * _EDGES_PER_NODE + _hamming_distances(
        fingerprints[children], fingerprints[parents]
    )
