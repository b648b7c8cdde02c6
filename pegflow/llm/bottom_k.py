"""Bottom-k sketches: the k smallest hashes of a text's word shingles under a single hash function.

The k smallest values across two sketches form the sketch of the union of their sets, which is a uniform sample of
that union. The fraction of the sample present in both sketches estimates the Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

from pegflow.llm.arrays import mix64, find_runs

_BITS_PER_VALUE = 4
_PADDING = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    has a single shingle, and one without words has none. Two texts match if the Jaccard similarity of their shingle
    sets is at least ``percent`` percent. ``miss_chance`` bounds the false negative probability for a pair exactly at
    that threshold; the probability falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.sketch_size % 16
            or not self.least_shared()
        ):
            raise ValueError(
                "need a word per shingle, a percentage, and a multiple of 16 large enough to sketch it"
            )

    def least_shared(self) -> int:
        """Return the overlap threshold for a full union sketch that keeps false negatives within ``miss_chance``."""
        size = self.sketch_size
        threshold = self.percent / 100
        tail_prob = 0.0
        for overlap in range(size):
            tail_prob += (
                math.comb(size, overlap)
                * threshold**overlap
                * (1 - threshold) ** (size - overlap)
            )
            if tail_prob > self.miss_chance:
                return overlap
        return size

    def needed(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum sketch overlap that a match requires for each set size."""
        min_set_overlap = -(-set_sizes * self.percent // 100)
        # The union of a small set and any matching set fits in one sketch, so there is no sampling error.
        fits_in_sketch = 100 * set_sizes <= self.percent * self.sketch_size
        return np.where(
            fits_in_sketch,
            min_set_overlap,
            np.minimum(min_set_overlap, self.least_shared()),
        )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                )
            )
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct shingle hashes in ascending order. The first ``sketch_size`` form the sketch."""
        words = text.lower().split()
        width = max(1, min(self.shingle_words, len(words)))
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        num_shingles = len(words) - width + 1
        hashes = word_hashes[:num_shingles]
        for offset in range(1, width):
            hashes = mix64(hashes) + word_hashes[offset : offset + num_shingles]
        hashes = np.sort(mix64(hashes).view(np.int64))
        return hashes[find_runs(hashes)[0]]

    def bitmap(self, sketch: np.ndarray) -> bytes:
        """Return a compact bitmap. Bitmap Hamming distance is at most the size of the sketches' symmetric difference."""
        bits = np.zeros(_BITS_PER_VALUE * self.sketch_size, bool)
        bits[sketch % len(bits)] = True
        return np.packbits(bits).tobytes()

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def union_sketch_overlaps(
    sketch: np.ndarray, others: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``sketch`` with each padded row of ``others``, returning each union sketch's overlap count and size."""
    sketch_size = others.shape[1]
    positions = np.searchsorted(sketch, others)
    is_shared = sketch[np.minimum(positions, len(sketch) - 1)] == others
    rank_in_union = (
        np.arange(sketch_size) + positions - (np.cumsum(is_shared, axis=1) - is_shared)
    )
    union_sizes = len(sketch) + (others != _PADDING).sum(axis=1) - is_shared.sum(axis=1)
    return (is_shared & (rank_in_union < sketch_size)).sum(axis=1), np.minimum(
        union_sizes, sketch_size
    )


class ComparisonCell:
    """A bounded group of texts to compare other texts against, each labeled with its connected component."""

    def __init__(self, similarity: SimilarityConfig, min_overlap: int):
        self._similarity = similarity
        self._least_shared = min_overlap
        self._sketches = np.empty((0, similarity.sketch_size), np.int64)
        self._sets: list[set] = []
        self.labels: list[int] = []

    def read(self, text: bytes) -> tuple[np.ndarray, set]:
        return self._similarity.hashes(text)[
            : self._similarity.sketch_size
        ], self._similarity.shingles(text)

    def add(self, sketch: np.ndarray, shingles: set, label: int) -> None:
        padded = np.full((1, self._similarity.sketch_size), _PADDING)
        padded[0, : len(sketch)] = sketch
        self._sketches = np.concatenate((self._sketches, padded))
        self._sets.append(shingles)
        self.labels.append(label)

    def linked_labels(self, sketch: np.ndarray, shingles: set, label: int) -> set[int]:
        """Return other labels matching a text, verifying candidates best estimate first until one per label matches."""
        overlaps, union_sizes = union_sketch_overlaps(sketch, self._sketches)
        is_sampled = union_sizes == self._similarity.sketch_size
        is_candidate = np.where(
            is_sampled,
            overlaps >= self._least_shared,
            100 * overlaps >= self._similarity.percent * union_sizes,
        )
        candidates = is_candidate.nonzero()[0]
        matched_labels = {label}
        for idx in candidates[
            np.argsort(-overlaps[candidates] / union_sizes[candidates])
        ].tolist():
            if self.labels[idx] not in matched_labels and self._similarity.links(
                shingles, self._sets[idx]
            ):
                matched_labels.add(self.labels[idx])
        return matched_labels - {label}

    def relabel(self, old_labels: set[int], new_label: int) -> None:
        self.labels = [
            new_label if label in old_labels else label for label in self.labels
        ]
