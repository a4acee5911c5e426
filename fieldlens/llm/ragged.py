"""Utilities for ragged arrays, stored as a flat NumPy array of values and an array of offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges, in order, into parallel arrays of range indices and positions."""
    offsets = lengths_to_offsets(stops - starts)
    range_indices = parent_indices(offsets)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most ``budget``; a costlier element gets its own slice."""
    cum_costs, start = lengths_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(cum_costs, cum_costs[start] + budget, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric Arrow list array, treating nulls as empty lists."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths
    )


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def from_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array that contains no nulls."""
    _, offsets_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each value holds the raw bytes of one list."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * values.itemsize)
    buffers = [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
