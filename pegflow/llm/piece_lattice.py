"""Subword segmentation: a lattice of vocabulary pieces built with a suffix array, and Viterbi and BPE decoders for it."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np

from pegflow.llm.arrays import mix64, concat_ranges, find_runs
from pegflow.llm.suffix_array import sort_by_prefix

# Neither byte occurs in UTF-8. The first separates words, and the second sorts after any continuation of a piece.
SEPARATOR, _ABOVE_ALL = b"\xfe", b"\xff"

# ID of an edge covering one byte of an out-of-vocabulary character. Also used as the start-of-word sentinel.
NO_PIECE = -1

# The (starts, ends, ids) of edges that end at the same offset within their words, sorted by end and then by start.
EdgeBatch = tuple[np.ndarray, np.ndarray, np.ndarray]


class Lattice:
    """Finds every occurrence of every vocabulary piece in a text."""

    def __init__(self, pieces: Mapping[bytes, int]):
        sorted_pieces = sorted(pieces)
        self._width = max(map(len, sorted_pieces)) + 1
        self._lowest = np.array(sorted_pieces, f"S{self._width}")
        self._highest = np.array(
            [piece + _ABOVE_ALL for piece in sorted_pieces], f"S{self._width}"
        )
        self._ids = np.array([pieces[piece] for piece in sorted_pieces])
        self._lengths = np.array([len(piece) for piece in sorted_pieces])
        self._is_character = np.array(
            [len(piece.decode()) == 1 for piece in sorted_pieces]
        )

    def waves(self, text: bytes, word_offsets: np.ndarray) -> Iterator[EdgeBatch]:
        """Yield edge batches by ascending end offset. ``word_offsets`` holds each position's offset within its word."""
        text_bytes = np.frombuffer(text, np.uint8)
        in_word = text_bytes != SEPARATOR[0]
        suffixes = sort_by_prefix(
            text, (in_word & (text_bytes >> 6 != 0b10)).nonzero()[0], self._width
        )
        prefixes = np.ndarray(
            len(text), f"S{self._width}", text + bytes(self._width), strides=(1,)
        )[suffixes]
        lower_bounds = np.searchsorted(prefixes, self._lowest)
        counts = np.searchsorted(prefixes, self._highest) - lower_bounds
        starts = suffixes[concat_ranges(lower_bounds, counts)]
        lengths = np.repeat(self._lengths, counts)

        is_single_char = np.repeat(self._is_character, counts)
        in_word[concat_ranges(starts[is_single_char], lengths[is_single_char])] = False
        oov_positions = in_word.nonzero()[0]
        ids = np.concatenate(
            (np.repeat(self._ids, counts), np.full(len(oov_positions), NO_PIECE))
        )
        starts, ends = np.concatenate((starts, oov_positions)), np.concatenate(
            (starts + lengths, oov_positions + 1)
        )
        order = np.argsort(
            (word_offsets[ends] * len(word_offsets) + ends) * self._width
            - (ends - starts)
        )
        starts = starts[order]
        ends = ends[order]
        ids = ids[order]
        for offset, size in zip(*find_runs(word_offsets[ends]), strict=True):
            yield starts[offset : offset + size], ends[offset : offset + size], ids[
                offset : offset + size
            ]


class ViterbiSegmenter:
    """Finds the highest-scoring path for unigram models (Viterbi). Ties are broken by the longer last piece."""

    def __init__(self, scores: Sequence[float], unknown_score: float):
        self._scores = np.append(scores, unknown_score)

    def last_pieces(self, text: bytes, edge_batches: Iterable[EdgeBatch]) -> np.ndarray:
        """Return, for each position, the ID of the last piece on the best path from the start of its word."""
        last_ids = np.full(len(text) + 1, NO_PIECE)
        best_scores = np.zeros(len(text) + 1)
        is_char_start = np.frombuffer(text, np.uint8) >> 6 != 0b10
        for starts, ends, ids in edge_batches:
            scores = best_scores[starts] + self._scores[ids] * is_char_start[starts]
            best_edges = np.lexsort((-scores, ends))[find_runs(ends)[0]]
            last_ids[ends[best_edges]], best_scores[ends[best_edges]] = (
                ids[best_edges],
                scores[best_edges],
            )
        return last_ids


class BpeSegmenter:
    """Finds the path that score-ordered BPE merges would produce, without running the merges on the text.

    A piece sequence is the BPE encoding of its text if and only if each adjacent pair is the encoding of its own text.
    Exactly one edge therefore extends a valid path at each position, and the pairwise check for it is worth caching.
    """

    _MEMORY_BITS = 21

    def __init__(self, pieces: Mapping[bytes, int], scores: Sequence[float]):
        self._texts = {piece_id: piece for piece, piece_id in pieces.items()}
        self._scores = {piece: scores[piece_id] for piece, piece_id in pieces.items()}
        self._histories: dict[int, list[tuple[bytes, bytes, float]]] = {
            NO_PIECE: [(SEPARATOR, SEPARATOR, -math.inf)]
        }
        self._verdicts: np.ndarray | None = None

    def _history(self, piece_id: int) -> list[tuple[bytes, bytes, float]]:
        """Return (first part, last part, next merge score) per merge step. Empty if merges cannot form the piece."""
        if piece_id not in self._histories:
            parts = [character.encode() for character in self._texts[piece_id].decode()]
            history = []
            while not history or history[-1][2] > -math.inf:
                scores = [
                    self._scores.get(left + right, -math.inf)
                    for left, right in pairwise(parts)
                ]
                history.append(
                    (parts[0], parts[-1], best_score := max(scores, default=-math.inf))
                )
                if best_score > -math.inf:
                    index = scores.index(best_score)
                    parts[index : index + 2] = [parts[index] + parts[index + 1]]
            self._histories[piece_id] = history if len(parts) == 1 else []
        return self._histories[piece_id]

    def _stay_apart(self, left_id: int, right_id: int) -> bool:
        """Return whether both adjacent pieces form with no merge across their boundary. Ties merge leftmost first."""
        left_history = self._history(left_id)
        right_history = self._history(right_id)
        i = j = 0
        while right_history:
            (_, left_suffix, left_score), (right_prefix, _, right_score) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(left_suffix + right_prefix, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                break
            if left_score == right_score == -math.inf:
                return True
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return False

    def _fit(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Evaluate ``_stay_apart`` for a batch of pairs, memoizing the results in a fixed-size direct-mapped cache."""
        if self._verdicts is None:
            self._verdicts = np.full(1 << self._MEMORY_BITS, -1)
        pair_keys = (left_ids + 1) << 24 | (right_ids + 1)
        slots = (mix64(pair_keys.view(np.uint64)) >> (64 - self._MEMORY_BITS)).view(
            np.int64
        )
        entries = self._verdicts.take(slots)
        if len(cache_misses := (entries >> 1 != pair_keys).nonzero()[0]):
            new_keys, inverse = np.unique(pair_keys[cache_misses], return_inverse=True)
            results = [
                self._stay_apart((key >> 24) - 1, (key & 0xFFFFFF) - 1)
                for key in new_keys.tolist()
            ]
            entries[cache_misses] = self._verdicts[slots[cache_misses]] = (
                new_keys << 1 | results
            )[inverse]
        return entries & 1 == 1

    def last_pieces(self, text: bytes, edge_batches: Iterable[EdgeBatch]) -> np.ndarray:
        """Return, for each position, the ID of the last piece on the BPE path from the start of its word."""
        last_ids = np.full(len(text) + 1, NO_PIECE)
        for starts, ends, ids in edge_batches:
            is_compatible = self._fit(last_ids[starts], ids)
            last_ids[ends[is_compatible]] = ids[is_compatible]
        return last_ids
