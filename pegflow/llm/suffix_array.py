"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions there is a shift below ``PERIOD`` that moves both into the cover. Once the suffixes in the cover
are ranked, two suffixes that share their first ``PERIOD`` bytes can be compared in constant time, regardless of the
length of their common prefix. Buckets can then be sorted independently, with only one in memory at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pegflow.llm.arrays import find_runs

# Every residue modulo PERIOD is the difference of two members of DIFFERENCE_COVER.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_COVER_MASK = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_COVER_SHIFT = (
    (_COVER_MASK[:, None, :] & _COVER_MASK[None, :, :]).argmax(axis=2).astype(np.int8)
)


def compute_prefix_keys(text: bytes, padding: int = 0) -> np.ndarray:
    """Return the eight bytes at each position as an integer sort key, after appending ``padding`` zero bytes."""
    padded = text + bytes(padding + 8)
    return np.ndarray(len(text) + padding, ">u8", padded, strides=(1,)).astype(
        np.uint64
    )


class _SuffixSortState:
    """Partially sorted suffixes. Adjacent suffixes that compare equal so far form a group."""

    def __init__(self, positions: np.ndarray):
        self.order = positions.copy()
        self.opens_group = np.arange(len(positions)) == 0
        self.tied = np.arange(len(positions))

    def groups(self) -> np.ndarray:
        return np.cumsum(self.opens_group[self.tied], dtype=np.uint64) - 1

    def refine(
        self,
        group_ids: np.ndarray,
        keys: np.ndarray,
        key_bits: int,
        settled: np.ndarray | None = None,
    ) -> None:
        """Sort each tied group by ``key_bits``-bit keys, then drop singletons and ``settled`` suffixes from ``tied``."""
        keys = keys.astype(np.uint64) | (group_ids << key_bits)
        # With many small groups the keys are nearly sorted already, which the stable sort exploits.
        permutation = np.argsort(
            keys, kind="stable" if 8 * group_ids[-1] > len(keys) else None
        )
        keys = keys[permutation]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        self.order[self.tied] = self.order[self.tied][permutation]
        self.opens_group[self.tied] = is_boundary[:-1]
        is_singleton = is_boundary[:-1] & is_boundary[1:]
        self.tied = self.tied[
            ~(is_singleton if settled is None else is_singleton | settled[permutation])
        ]

    def by_prefix(self, prefix_keys: np.ndarray, depth: int) -> _SuffixSortState:
        offset = 0
        while offset < depth and len(self.tied):
            group_ids = self.groups()
            width = min((64 - int(group_ids[-1]).bit_length()) // 8, depth - offset)
            self.refine(
                group_ids,
                prefix_keys[self.order[self.tied] + offset] >> (64 - 8 * width),
                8 * width,
            )
            offset += width
        return self

    def by_cover_ranks(self, ranks: np.ndarray) -> _SuffixSortState:
        """Quicksort all tied groups at once, comparing suffixes by their difference cover ranks."""
        while len(self.tied):
            group_ids = self.groups()
            positions = self.order[self.tied]
            starts, sizes = find_runs(group_ids)
            pivot = np.repeat(positions[starts + sizes // 2], sizes)
            shift = _COVER_SHIFT[positions % PERIOD, pivot % PERIOD]
            comparison = np.sign(ranks[positions + shift] - ranks[pivot + shift])
            self.refine(group_ids, comparison + 1, 2, settled=comparison == 0)
        return self


def sort_by_prefix(text: bytes, positions: np.ndarray, depth: int) -> np.ndarray:
    """Sort suffix positions by directly comparing their first ``depth`` bytes. Best suited to small depths."""
    return (
        _SuffixSortState(positions)
        .by_prefix(compute_prefix_keys(text, depth), depth)
        .order
    )


def _rank_cover_suffixes(
    prefix_keys: np.ndarray, length: int, depth: int
) -> np.ndarray:
    """Rank the suffixes in the cover by at least ``depth`` bytes, using prefix doubling from ``PERIOD`` bytes."""
    sample = np.add.outer(np.arange(0, length, PERIOD), DIFFERENCE_COVER).ravel()
    state = _SuffixSortState(sample[sample < length]).by_prefix(prefix_keys, PERIOD)
    ranks = np.zeros(length + PERIOD, np.int32)
    sorted_depth = PERIOD
    while True:
        ranks[state.order] = np.cumsum(state.opens_group)
        if sorted_depth >= depth or not len(state.tied):
            return ranks
        state.refine(
            state.groups(),
            ranks[np.minimum(state.order[state.tied] + sorted_depth, length)],
            32,
        )
        sorted_depth *= 2


class SuffixSorter:
    """Sorts selected suffixes of one text block by their first ``depth`` bytes."""

    def __init__(self, text: bytes, depth: int):
        self._depth = depth
        self._words = compute_prefix_keys(text, PERIOD)
        self._ranks = _rank_cover_suffixes(self._words, len(text), depth)

    def buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield consecutive buckets of the suffix array. Suffixes with the same eight-byte prefix share a bucket."""
        prefix_keys = self._words[positions]
        stride = max(1, bucket_size // 64)
        splitters = np.unique(
            np.sort(prefix_keys[::stride])[:: bucket_size // stride][1:]
        )
        bucket_ids = np.searchsorted(splitters, prefix_keys, "right")
        for bucket_id in range(len(splitters) + 1):
            state = _SuffixSortState(positions[bucket_ids == bucket_id])
            yield state.by_prefix(self._words, PERIOD).by_cover_ranks(self._ranks).order

    def ties(self, order: np.ndarray) -> np.ndarray:
        """Return the indices in ``order`` whose suffix shares its first ``depth`` bytes (at least 8) with the next."""
        indices = np.arange(max(0, len(order) - 1))
        for offset in (self._depth - 8, *range(0, self._depth - 8, 8)):
            shifted_keys = self._words[offset:]
            indices = indices[
                shifted_keys[order[indices]] == shifted_keys[order[indices + 1]]
            ]
        return indices
