"""An array-backed SentencePiece vocabulary for piece lookup, transition checks and decoding."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from fieldlens.llm import ragged

SPACE = "▁"
_CODE_POINT_BITS = 21
_SLOT_BITS = 21


def to_code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and their offsets."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return code_points, ragged.lengths_to_offsets(
        np.array([len(text) for text in texts], np.int64)
    )


class PieceVocabulary:
    """The vocabulary of a BPE or unigram model with byte fallback and no user-defined pieces."""

    def __init__(self, model: bytes):
        self.model = model
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.unknown = processor.unk_id()
        pieces = [processor.id_to_piece(piece_id) for piece_id in range(self.size)]
        self.byte_pieces = np.array(
            [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        )
        if self.unknown in self.byte_pieces:
            raise ValueError(
                "the model has no byte fallback, so it would lose characters"
            )
        non_text_ids = {
            n
            for n in range(self.size)
            if processor.is_control(n) or processor.is_unknown(n)
        }
        special_ids = non_text_ids | set(self.byte_pieces.tolist())
        self.ids = {piece: n for n, piece in enumerate(pieces) if n not in special_ids}

        self.lengths = np.array(
            [len(piece) if piece in self.ids else 1 for piece in pieces]
        )
        self.longest = int(self.lengths.max())
        self.scores = np.array(
            [processor.get_score(piece_id) for piece_id in range(self.size)]
        )
        self.scores[self.unknown] = self.scores.min() - 10
        self.adds_space = processor.normalize("a").startswith(SPACE)
        self._merges = _MergeRules(self, pieces) if _is_bpe_model(processor) else None

        surface_forms = [piece.replace(SPACE, " ").encode() for piece in pieces]
        for piece_id in non_text_ids:
            surface_forms[piece_id] = b""
        for byte, piece_id in enumerate(self.byte_pieces):
            surface_forms[piece_id] = bytes([byte])
        self._spellings = pa.array(surface_forms, pa.large_binary())
        self._build_trie()

    def normalize(self, texts: pa.Array) -> list[str]:
        """Apply the model's normalization, which replaces spaces with its whitespace marker."""
        processor = SentencePieceProcessor(model_proto=self.model)
        return [processor.normalize(text) for text in texts.to_pylist()]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each list of valid ids to text. Invalid UTF-8 is replaced with U+FFFD."""
        data, byte_offsets = ragged.from_bytes(self._spellings.take(ids))
        raw_texts = ragged.to_bytes(data, byte_offsets[offsets]).to_pylist()
        prefix = b" " * self.adds_space
        texts = [raw.removeprefix(prefix).decode(errors="replace") for raw in raw_texts]
        return pa.array(texts, pa.string())

    def may_cut(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask over character boundaries that is true only where no piece can span one."""
        return ~self._joined[_slots(code_points[:-1], code_points[1:])]

    def pieces_at(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return matching piece ids indexed by ``[start, length - 1]``, with -1 for no match.

        Matches never cross text boundaries. An out-of-vocabulary character matches the unknown
        piece.
        """
        matches = np.full((len(code_points), self.longest), -1, np.int32)
        starts = np.arange(len(code_points))
        stops = offsets[1:][ragged.parent_indices(offsets)]
        nodes = np.zeros(len(code_points), np.int64)
        for depth in range(self.longest):
            nodes = (
                self._trie.get_indexer(
                    nodes << _CODE_POINT_BITS | code_points[starts + depth]
                )
                + 1
            )
            matches[starts, depth] = self._node_pieces[nodes]
            active = (nodes > 0) & (starts + depth + 1 < stops)
            starts = starts[active]
            stops = stops[active]
            nodes = nodes[active]
        matches[matches[:, 0] < 0, 0] = self.unknown
        return matches

    def may_follow(self, previous: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Check whether each transition is valid. At the start of a text, pass the unknown id."""
        if self._merges is None:
            return np.ones(len(pieces), bool)
        return self._merges.leave_apart(previous, pieces)

    def _build_trie(self) -> None:
        """Build a trie of piece prefixes. Position i of the index corresponds to node i + 1."""
        prefixes = sorted(
            {piece[:end] for piece in self.ids for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self._trie = pd.Index(
            [nodes[p[:-1]] << _CODE_POINT_BITS | ord(p[-1]) for p in prefixes[1:]]
        )
        self._node_pieces = np.array(
            [self.ids.get(prefix, -1) for prefix in prefixes], np.int32
        )
        code_points, offsets = to_code_points(list(self.ids))
        same_piece = np.diff(ragged.parent_indices(offsets)) == 0
        self._joined = np.zeros(1 << _SLOT_BITS, bool)
        self._joined[
            _slots(code_points[:-1][same_piece], code_points[1:][same_piece])
        ] = True


class _MergeRules:
    """Checks whether BPE encodes the concatenation of two pieces as exactly those two pieces."""

    def __init__(self, vocabulary: PieceVocabulary, pieces: list[str]):
        ids = vocabulary.ids
        unknown = vocabulary.unknown
        self._size = vocabulary.size
        merges = {
            ids[piece[:split]] * self._size + ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(list(merges))
        self._results = np.array(list(merges.values()))
        self._ranks = np.unique(-vocabulary.scores[self._results], return_inverse=True)[
            1
        ]
        char_ids = [
            [ids.get(c, unknown) for c in p] if p in ids else [unknown] for p in pieces
        ]
        self._letters, self._offsets = ragged.from_lists(pa.array(char_ids))
        self._memory: np.ndarray | None = None

    def leave_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE preserves each pair, memoizing results in a fixed-size cache."""
        if self._memory is None:
            self._memory = np.full(1 << _SLOT_BITS, -1, np.int64)
        pair_keys = left.astype(np.int64) * self._size + right
        slots = _slots(left, right)
        entries = self._memory[slots]
        misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(misses):
            new_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            entries[misses] = (
                new_keys << 1 | self._replay(*np.divmod(new_keys, self._size))
            )[inverse]
            self._memory[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Run BPE on each pair's characters and check whether the result is the original pair.

        The highest-scoring merge is applied first, with ties broken by leftmost position.
        """
        piece_ids = np.column_stack([left, right]).ravel()
        parents, positions = ragged.expand_ranges(
            self._offsets[piece_ids], self._offsets[piece_ids + 1]
        )
        pair_ids = parents // 2
        symbols = self._letters[positions]
        is_valid = np.zeros(len(left), bool)
        while len(symbols):
            bigrams = np.flatnonzero(pair_ids[:-1] == pair_ids[1:])
            rules = self._pairs.get_indexer(
                symbols[bigrams] * self._size + symbols[bigrams + 1]
            )
            mergeable = bigrams[rules >= 0]
            rules = rules[rules >= 0]
            priority = self._ranks[rules] * len(symbols) + mergeable
            best_priority = np.full(len(left), np.iinfo(np.int64).max)
            np.minimum.at(best_priority, pair_ids[mergeable], priority)
            active = (best_priority < np.iinfo(np.int64).max)[pair_ids]

            finished = bigrams[~active[bigrams]]
            finished_ids = pair_ids[finished]
            unchanged = (symbols[finished] == left[finished_ids]) & (
                symbols[finished + 1] == right[finished_ids]
            )
            is_valid[finished_ids[unchanged]] = True

            selected = priority == best_priority[pair_ids[mergeable]]
            symbols[mergeable[selected]] = self._results[rules[selected]]
            active[mergeable[selected] + 1] = False
            pair_ids = pair_ids[active]
            symbols = symbols[active]
        return is_valid


def _slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map integer pairs to hash table slots with a multiplicative hash."""
    mixed = left.astype(np.uint32) * np.uint32(0x85EBCA6B) + right.astype(np.uint32)
    return mixed * np.uint32(0x9E3779B1) >> np.uint32(32 - _SLOT_BITS)


def _is_bpe_model(processor: SentencePieceProcessor) -> bool:
    """Detect a BPE model by trying n-best encoding, which only unigram models support.

    SentencePiece does not expose the model type directly.
    """
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return True
    return False
