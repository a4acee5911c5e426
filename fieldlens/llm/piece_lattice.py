"""Viterbi search over the lattice of a text's pieces, in the max-plus semiring.

A path's score is the sum of its piece scores, or negative infinity if it contains an invalid
transition. In a unigram model every transition is valid, and the best path is the encoding. In a
BPE model a sequence is the encoding of its text if and only if every adjacent pair is the encoding
of its own text (Berglund and van der Merwe, 2023), so the only finite path matches the BPE output.

The *state* at a chunk boundary is the piece containing the last character before the boundary. It
is encoded as ``n_before * longest + n_after``, where ``n_before`` and ``n_after`` count the piece's
characters on each side of the boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from fieldlens.llm import ragged
from fieldlens.llm.piece_vocabulary import PieceVocabulary, to_code_points

# Outside the Unicode range, so no piece can contain or span it.
_SENTINEL = np.array([0x110000], np.uint32)
# The lattice needs on the order of a hundred bytes per character, so it is built in batches.
_CODE_POINT_BATCH_SIZE = 1 << 17


class Chunk(NamedTuple):
    """A slice of normalized text, including ``before`` and ``after`` characters of overlap."""

    text: str
    before: int
    after: int


def encode(
    vocabulary: PieceVocabulary, texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode normalized texts, returning the token ids and offsets of their best paths.

    Every path passes through the boundaries that no piece spans. The segments between them, mostly
    words, are deduplicated so that each is encoded only once.
    """
    code_points, offsets = to_code_points(texts)
    if not len(code_points):
        return np.zeros(0, np.int32), offsets
    is_boundary = np.concatenate([[True], vocabulary.may_cut(code_points), [True]])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = ragged.to_bytes(code_points, boundaries).dictionary_encode()
    lengths = np.diff(ragged.from_bytes(segments.dictionary)[1]) // code_points.itemsize
    batches = ragged.slice_by_budget(lengths, _CODE_POINT_BATCH_SIZE)
    encoded = pa.concat_arrays(
        [_backtrace(vocabulary, segments.dictionary[b]) for b in batches]
    )
    ids, starts = ragged.from_lists(encoded.take(segments.indices))
    return ids, starts[np.searchsorted(boundaries, offsets)]


def split_into_chunks(vocabulary: PieceVocabulary, text: str, size: int) -> list[Chunk]:
    """Split normalized text into chunks of ``size`` characters; the last includes the remainder."""
    overlap = vocabulary.longest
    size = max(size, 2 * overlap)
    boundaries = [*range(0, max(len(text) - size, 0) + 1, size), len(text)]
    chunks = []
    for start, stop in zip(boundaries, boundaries[1:]):
        before = min(overlap, start)
        after = min(overlap, len(text) - stop)
        chunks.append(Chunk(text[start - before : stop + after], before, after))
    return chunks


def compute_transfer_matrices(
    vocabulary: PieceVocabulary, chunks: Sequence[Chunk]
) -> list[list[tuple]]:
    """Return each chunk's sparse transfer matrix as (entry state, exit state, best score) tuples.

    Only finite scores are included. A chunk's scores may all be shifted by the same constant, which
    does not affect the best path.
    """
    sequences = []
    for chunk_id, chunk in enumerate(chunks):
        code_points = _drop_shared_middle(vocabulary, chunk)
        for n_before, n_after in _entry_states(vocabulary, chunk):
            sequences.append(
                (chunk_id, n_before, n_after, code_points[chunk.before - n_before :])
            )

    matrices: list[list[tuple]] = [[] for _ in chunks]
    sizes = np.array([len(seq[-1]) for seq in sequences])
    for batch in ragged.slice_by_budget(sizes, _CODE_POINT_BATCH_SIZE):
        chunk_ids, n_before, n_after, texts = zip(*sequences[batch])
        offsets = ragged.lengths_to_offsets(sizes[batch])
        best_scores, last_pieces = _forward(
            vocabulary, np.concatenate(texts), offsets, np.add(n_before, n_after)
        )
        entry_states = np.multiply(n_before, vocabulary.longest) + n_after
        # The entry piece is scored by the chunk it starts in, so it must not be counted twice.
        entry_scores = np.where(
            entry_states > 0,
            best_scores[offsets[:-1] + np.add(n_before, n_after) - 1],
            0,
        )
        boundaries = offsets[1:] - [chunks[chunk_id].after for chunk_id in chunk_ids]
        seq_ids, ends = ragged.expand_ranges(
            np.maximum(boundaries - 1, offsets[:-1]), offsets[1:]
        )
        exit_after = ends + 1 - boundaries[seq_ids]
        exit_before = vocabulary.lengths[last_pieces[ends]] - exit_after
        exit_states = exit_before * vocabulary.longest + exit_after
        for i in np.flatnonzero((exit_before > 0) & np.isfinite(best_scores[ends])):
            seq_id = seq_ids[i]
            cell = (
                int(entry_states[seq_id]),
                int(exit_states[i]),
                float(best_scores[ends[i]] - entry_scores[seq_id]),
            )
            matrices[chunk_ids[seq_id]].append(cell)
    return matrices


def find_best_states(matrices: Sequence[Sequence[tuple]]) -> list[int]:
    """Return the best path's state at every chunk boundary, including the text's start and end."""
    states = [{0} for _ in range(len(matrices) + 1)]
    for boundary, cells in enumerate(matrices):
        states[boundary].update(entry_state for entry_state, _, _ in cells)
        states[boundary + 1].update(exit_state for _, exit_state, _ in cells)
    states = [sorted(candidates) for candidates in states]
    dense = []
    for cells, rows, columns in zip(matrices, states, states[1:]):
        dense.append(np.full((len(rows), len(columns)), -np.inf))
        for entry_state, exit_state, score in cells:
            dense[-1][rows.index(entry_state), columns.index(exit_state)] = score
    return [
        candidates[i] for candidates, i in zip(states, _scan_boundary_states(dense))
    ]


def extract_chunk_text(
    vocabulary: PieceVocabulary, chunk: Chunk, entry_state: int, exit_state: int
) -> str:
    """Return the text of the pieces that start in a chunk.

    Encoding it on its own gives the same ids as it has within the full text.
    """
    start = chunk.before + entry_state % vocabulary.longest
    return chunk.text[
        start : len(chunk.text) - chunk.after + exit_state % vocabulary.longest
    ]


def max_plus_product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine the transfer matrices of two adjacent spans of text. The product is associative."""
    return (left[:, :, None] + right[None]).max(axis=1)


def _scan_boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """Tree-reduce adjacent matrices, then resolve the boundary states in a down-sweep."""
    if len(matrices) == 1:
        return list(np.unravel_index(matrices[0].argmax(), matrices[0].shape))
    pairs = list(zip(matrices[::2], matrices[1::2]))
    parent_states = _scan_boundary_states(
        [max_plus_product(*pair) for pair in pairs] + matrices[2 * len(pairs) :]
    )
    states = []
    for (left, right), entry_state, exit_state in zip(
        pairs, parent_states, parent_states[1:]
    ):
        states += [entry_state, (left[entry_state] + right[:, exit_state]).argmax()]
    return states + parent_states[len(pairs) :]


def _entry_states(vocabulary: PieceVocabulary, chunk: Chunk) -> list[tuple[int, int]]:
    if not chunk.before:
        return [(0, 0)]
    return [
        (n_before, n_after)
        for n_before in range(1, chunk.before + 1)
        for n_after in range(vocabulary.longest - n_before + 1)
        if n_before + n_after == 1
        or chunk.text[chunk.before - n_before : chunk.before + n_after]
        in vocabulary.ids
    ]


def _drop_shared_middle(vocabulary: PieceVocabulary, chunk: Chunk) -> np.ndarray:
    """Return a chunk's code points, with the span shared by all paths replaced by a sentinel.

    That span lies between the first and last boundaries that no piece crosses.
    """
    code_points = to_code_points([chunk.text])[0]
    boundaries = np.flatnonzero(vocabulary.may_cut(code_points)) + 1
    boundaries = boundaries[
        (boundaries >= chunk.before) & (boundaries < len(code_points) - chunk.after)
    ]
    if len(boundaries) < 2:
        return code_points
    return np.concatenate(
        [code_points[: boundaries[0]], _SENTINEL, code_points[boundaries[-1] :]]
    )


def _forward(
    vocabulary: PieceVocabulary,
    code_points: np.ndarray,
    offsets: np.ndarray,
    first_lengths: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Run the Viterbi forward pass, vectorized across texts.

    Returns the score and last piece of the best path ending at each character. A positive entry in
    ``first_lengths`` constrains the length of that text's first piece.
    """
    pieces = vocabulary.pieces_at(code_points, offsets)
    if first_lengths is not None:
        constrained = np.flatnonzero(first_lengths)
        allowed = (
            np.arange(1, vocabulary.longest + 1) == first_lengths[constrained, None]
        )
        pieces[offsets[constrained]] = np.where(
            allowed, pieces[offsets[constrained]], -1
        )
    best_scores = np.full(len(code_points), -np.inf)
    last_pieces = np.full(len(code_points), vocabulary.unknown, np.int32)
    non_empty = np.diff(offsets) > 0
    positions = offsets[:-1][non_empty]
    stops = offsets[1:][non_empty]
    prefix_scores = np.zeros(len(positions))
    previous = np.full(len(positions), vocabulary.unknown, np.int32)
    while len(positions):
        candidates = pieces[positions]
        seq_ids, end_offsets = np.nonzero(candidates >= 0)
        candidates = candidates[seq_ids, end_offsets]
        ends = positions[seq_ids] + end_offsets
        scores = prefix_scores[seq_ids] + vocabulary.scores[candidates]
        improved = np.flatnonzero(scores > best_scores[ends])
        improved = improved[
            vocabulary.may_follow(previous[seq_ids[improved]], candidates[improved])
        ]
        best_scores[ends[improved]], last_pieces[ends[improved]] = (
            scores[improved],
            candidates[improved],
        )
        active = positions + 1 < stops
        positions = positions[active]
        stops = stops[active]
        prefix_scores = best_scores[positions]
        previous = last_pieces[positions]
        positions = positions + 1
    return best_scores, last_pieces


def _backtrace(vocabulary: PieceVocabulary, texts: pa.Array) -> pa.Array:
    """Return the token ids of non-empty UTF-32 texts, with byte fallback for unknown characters."""
    data, byte_offsets = ragged.from_bytes(texts)
    code_points = data.view(np.uint32)
    offsets = byte_offsets // 4
    last_pieces = _forward(vocabulary, code_points, offsets)[1]
    on_path = np.zeros(len(code_points), bool)
    ends, starts = offsets[1:] - 1, offsets[:-1]
    while len(ends):
        on_path[ends] = True
        ends = ends - vocabulary.lengths[last_pieces[ends]]
        ends, starts = ends[ends >= starts], starts[ends >= starts]

    is_unknown = on_path & (last_pieces == vocabulary.unknown)
    counts = on_path.astype(np.int64)
    counts[is_unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
    )
    utf8_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
    ids = np.repeat(last_pieces, counts)
    ids[ids == vocabulary.unknown] = vocabulary.byte_pieces[
        np.frombuffer(utf8_bytes, np.uint8)
    ]
    return ragged.to_lists(ids, ragged.lengths_to_offsets(counts)[offsets])
