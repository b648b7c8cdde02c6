"""Approximate multi-passage search, filtered by the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

An edit affects at most q of a passage's q-grams. So where a passage of m characters occurs with at most k edits,
at least m - q + 1 - k * q of its q-grams occur too, all on k + 1 adjacent diagonals. Shared q-grams are counted in
bands that overlap by at least that much, and only bands that reach this threshold are aligned. The filter is lossless.

The same applies to short excerpts of a passage. They reuse the passage's index entries, so overlapping excerpts do not
grow the index: per-excerpt counts are computed only for narrow bands that reach the excerpt threshold over the whole
passage.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from pegflow.llm.arrays import slice_by_size, sizes_to_offsets, concat_ranges, find_runs

WHOLE_PASSAGE = -1

_HIT_BATCH_SIZE = 1 << 21
_BAND_BATCH_SIZE = 2_048


def _hash_qgrams(code_points: np.ndarray, q: int, bits: int) -> np.ndarray:
    """Hash the q-gram at each position. Collisions only inflate counts, and alignment rejects any false positives."""
    count = max(0, len(code_points) - q + 1)
    hashes = np.zeros(count, np.uint32)
    for offset in range(q):
        hashes += code_points[offset : offset + count]
        hashes *= 0x9E3779B1
    return hashes >> (32 - bits)


def _chunk_bands(bands: np.ndarray) -> Iterator[np.ndarray]:
    return (
        bands[:, i : i + _BAND_BATCH_SIZE]
        for i in range(0, bands.shape[1], _BAND_BATCH_SIZE)
    )


class PassageIndex:
    """A q-gram index over passages (arrays of positive code points), each with its own maximum edit distance.

    A passage longer than ``excerpt_chars`` also has an excerpt of that length at every ``stride`` and at its end.
    """

    def __init__(
        self,
        passages: Sequence[np.ndarray],
        edit_percent: int,
        q: int,
        excerpt_chars: int = 0,
        stride: int = 1,
    ):
        self._lengths = np.array([len(passage) for passage in passages])
        self._budgets = self._lengths * edit_percent // 100
        self._longest = int(self._lengths.max())
        self._edit_percent = edit_percent
        self._excerpt = min(excerpt_chars or self._longest, self._longest)
        self._stride = stride
        max_excerpt_edits = self._excerpt * edit_percent // 100
        # Cap q so the lemma guarantees at least one shared q-gram for every passage and excerpt.
        self._q = min(
            q,
            int((self._lengths // (self._budgets + 1)).min()),
            self._excerpt // (max_excerpt_edits + 1),
        )
        self._bounds = self._lengths + 1 - self._q * (self._budgets + 1)
        excerpt_threshold = self._excerpt + 1 - self._q * (max_excerpt_edits + 1)
        self._excerpt_bounds = np.where(
            self._lengths > self._excerpt, excerpt_threshold, np.iinfo(np.int64).max
        )
        self._bin_bits = int(self._budgets.max()).bit_length()
        self._excerpt_bits = max_excerpt_edits.bit_length()
        self._characters, self._offsets = np.concatenate(passages), sizes_to_offsets(
            self._lengths
        )

        n_qgrams = self._lengths - self._q + 1
        self._bits = int(n_qgrams.sum()).bit_length() + 4
        self._buckets = _hash_qgrams(self._characters, self._q, self._bits)
        buckets = self._buckets[concat_ranges(self._offsets[:-1], n_qgrams)]
        # Adding a hit's text position to its entry gives the hit's diagonal.
        entries = (
            (np.repeat(np.arange(len(passages)), n_qgrams) << 40)
            + self._longest
            - concat_ranges(0, n_qgrams)
        )
        self._entries = entries[np.argsort(buckets)]
        bucket_sizes = np.bincount(buckets, minlength=1 << self._bits)
        self._used = bucket_sizes > 0
        self._firsts = sizes_to_offsets(bucket_sizes).astype(np.int32)

    @property
    def gap(self) -> int:
        """The number of padding zeros needed between two texts so that no alignment spans both."""
        return 1 << self._bin_bits

    def _bin_counts(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the narrow per-passage diagonal bins that have q-gram hits, and the hit count of each."""
        positions = self._used.take(buckets).nonzero()[0]
        buckets = buckets[positions]
        offsets = self._firsts.take(buckets)
        sizes = self._firsts.take(buckets + 1) - offsets
        bins = np.zeros(0, np.int64)
        counts = np.zeros(0, np.int64)
        for batch in slice_by_size(sizes, _HIT_BATCH_SIZE):
            diagonals = self._entries[
                concat_ranges(offsets[batch], sizes[batch])
            ] + np.repeat(positions[batch], sizes[batch])
            hits = np.sort(diagonals >> self._excerpt_bits)
            starts, lengths = find_runs(hits)
            if len(bins):
                bins, inverse = np.unique(
                    np.concatenate((bins, hits[starts])), return_inverse=True
                )
                counts = np.bincount(inverse, np.concatenate((counts, lengths))).astype(
                    np.int64
                )
            else:
                bins, counts = hits[starts], lengths
        return bins, counts

    def _bands(
        self, bins: np.ndarray, counts: np.ndarray, bits: int, min_hits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        totals = counts.copy()
        totals[:-1] += counts[1:] * (bins[1:] == bins[:-1] + 1)
        bands = bins[totals >= min_hits[bins >> (40 - bits)]] << bits
        return bands >> 40, (bands & ((1 << 40) - 1)) - self._longest

    def _passage_bands(
        self, bins: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        wide_bins = bins >> (self._bin_bits - self._excerpt_bits)
        starts = find_runs(wide_bins)[0]
        return self._bands(
            wide_bins[starts],
            np.add.reduceat(counts, starts),
            self._bin_bits,
            self._bounds,
        )

    def candidate_bands(self, text: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the passage id and lowest diagonal of each two-bin band that reaches the whole-passage threshold."""
        return self._passage_bands(
            *self._bin_counts(_hash_qgrams(text, self._q, self._bits))
        )

    def _excerpt_bands(
        self, buckets: np.ndarray, bins: np.ndarray, counts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the excerpts that reach the threshold as three-row arrays: passage id, lowest diagonal and start."""
        bands = self._bands(bins, counts, self._excerpt_bits, self._excerpt_bounds)
        width = 2 << self._excerpt_bits
        positions = np.arange(self._longest + (2 << self._excerpt_bits))
        for passage_ids, min_diagonals in _chunk_bands(np.stack(bands)):
            passage_hashes = self._buckets.take(
                self._offsets[passage_ids, None] + positions[: self._longest],
                mode="clip",
            )
            text_hashes = buckets.take(min_diagonals[:, None] + positions, mode="clip")
            is_hit = np.zeros(passage_hashes.shape, bool)
            for diagonal in range(width):
                is_hit |= (
                    passage_hashes
                    == text_hashes[:, diagonal : diagonal + self._longest]
                )
            prefix_sums = np.pad(is_hit, ((0, 0), (1, 0))).cumsum(
                axis=1, dtype=np.int32
            )
            last_starts = self._lengths[passage_ids] - self._excerpt
            n_excerpts = 1 + (last_starts + self._stride - 1) // self._stride
            band_ids = np.repeat(np.arange(len(passage_ids)), n_excerpts)
            starts = np.minimum(
                concat_ranges(0, n_excerpts) * self._stride, last_starts[band_ids]
            )
            totals = (
                prefix_sums[band_ids, starts + self._excerpt - self._q + 1]
                - prefix_sums[band_ids, starts]
            )
            is_candidate = totals >= self._excerpt_bounds[passage_ids[band_ids]]
            yield np.stack(
                (
                    passage_ids[band_ids[is_candidate]],
                    min_diagonals[band_ids[is_candidate]],
                    starts[is_candidate],
                )
            )

    def _align(
        self, text: np.ndarray, bands: np.ndarray, bits: int
    ) -> Iterator[np.ndarray]:
        """Compute banded semi-global edit distance, vectorised across bands, one passage character per step.

        Alignments may start and end anywhere in the text. Each DP cell stores edits * width + the starting diagonal
        of its best alignment.
        """
        passage_ids, min_diagonals, excerpts = bands
        starts = np.maximum(excerpts, 0)
        lengths = np.where(
            excerpts == WHOLE_PASSAGE, self._lengths[passage_ids], self._excerpt
        )
        # Include the bin below, since edits can take an alignment through it without any q-gram hit there.
        min_diagonals = min_diagonals + starts - (1 << bits)
        width = 3 << bits
        offsets = self._offsets[passage_ids] + starts
        limits = width * (lengths * self._edit_percent // 100 + 1)
        diagonals = np.arange(width, dtype=np.int32)
        active = np.arange(len(passage_ids))
        cells = np.tile(diagonals, (len(passage_ids), 1))
        for step in range(self._longest):
            text_chars = text.take(
                (min_diagonals[active] + step)[:, None] + diagonals, mode="clip"
            )
            next_cells = cells + np.int32(width) * (
                text_chars != self._characters[offsets[active] + step, None]
            )
            np.minimum(next_cells[:, :-1], cells[:, 1:] + width, out=next_cells[:, :-1])
            cells = (
                np.minimum.accumulate(next_cells - width * diagonals, axis=1)
                + width * diagonals
            )
            within_limit = cells < limits[active, None]
            is_complete = lengths[active] == step + 1
            if is_complete.any():
                rows, end_diagonals = (within_limit & is_complete[:, None]).nonzero()
                (edits, start_diagonals), band_ids = (
                    np.divmod(cells[rows, end_diagonals], width),
                    active[rows],
                )
                span = (
                    min_diagonals[band_ids] + start_diagonals,
                    min_diagonals[band_ids] + end_diagonals + step + 1,
                )
                yield np.stack(
                    (passage_ids[band_ids], edits, *span, excerpts[band_ids])
                )
            still_active = within_limit.any(axis=1) & ~is_complete
            active = active[still_active]
            cells = cells[still_active]
            if not len(active):
                return

    def search(self, text: np.ndarray) -> np.ndarray:
        """Return the alignments within the edit limit as a five-row array: passage id, edits, start, end and excerpt.

        The excerpt row holds the excerpt's offset in its passage, or ``WHOLE_PASSAGE`` for a whole-passage match.
        The text must be zero-padded on both sides.
        """
        buckets = _hash_qgrams(text, self._q, self._bits)
        bins, counts = self._bin_counts(buckets)
        passage_ids, min_diagonals = self._passage_bands(bins, counts)
        matches = [np.zeros((5, 0), np.int64)]
        for batch in _chunk_bands(
            np.stack(
                (passage_ids, min_diagonals, np.full(len(passage_ids), WHOLE_PASSAGE))
            )
        ):
            matches += self._align(text, batch, self._bin_bits)
        for bands in self._excerpt_bands(buckets, bins, counts):
            for batch in _chunk_bands(bands):
                matches += self._align(text, batch, self._excerpt_bits)
        return np.concatenate(matches, axis=1)
