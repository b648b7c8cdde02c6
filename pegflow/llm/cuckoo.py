"""A cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014): approximate set membership with deletion."""

from __future__ import annotations

import random
from collections.abc import Sequence

import numpy as np

SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """Stores 64-bit hashes as 16-bit fingerprints, each in one of two buckets that can be derived from each other.

    There are no false negatives, and the false positive rate is about 1 in 10,000. Fingerprints that cannot be placed
    overflow to the ``stash``, so insertion always succeeds.
    """

    def __init__(
        self,
        buckets: int,
        table: bytes | None = None,
        stash: Sequence[int] | None = None,
    ):
        if buckets < 1 or buckets & (buckets - 1):
            raise ValueError("the number of buckets must be a power of two")
        self._slots = np.frombuffer(
            bytearray(table or 2 * SLOTS_PER_BUCKET * buckets), "<u2"
        ).reshape(buckets, SLOTS_PER_BUCKET)
        self.stash = list(stash or ())

    @property
    def table(self) -> bytes:
        return self._slots.tobytes()

    def _other_bucket(self, bucket, fingerprint):
        return (bucket ^ (fingerprint * 0x5BD1E995 >> 8)) % len(self._slots)

    def _locate(self, hash_value):
        """Return the fingerprint and both candidate buckets for a hash or an array of hashes."""
        fingerprint = (hash_value >> 32) % 0xFFFF + 1
        bucket = hash_value % len(self._slots)
        return fingerprint, bucket, self._other_bucket(bucket, fingerprint)

    def _replace(self, bucket: int, old: int, new: int) -> bool:
        slots = self._slots[bucket].tolist()
        if old in slots:
            self._slots[bucket, slots.index(old)] = new
        return old in slots

    def insert(self, hash_value: int) -> None:
        fingerprint, bucket, alt_bucket = self._locate(hash_value)
        if self._replace(bucket, 0, fingerprint) or self._replace(
            alt_bucket, 0, fingerprint
        ):
            return
        # Seed with the hash so that a retried task builds the same table.
        rng = random.Random(hash_value)
        for _ in range(_MAX_KICKS):
            slot = rng.randrange(SLOTS_PER_BUCKET)
            fingerprint, self._slots[bucket, slot] = (
                int(self._slots[bucket, slot]),
                fingerprint,
            )
            bucket, alt_bucket = self._other_bucket(bucket, fingerprint), bucket
            if self._replace(bucket, 0, fingerprint):
                return
        self.stash.append(min(bucket, alt_bucket) << 16 | fingerprint)

    def delete(self, hash_value: int) -> None:
        """Remove one occurrence of a hash. Deleting a hash that was never inserted can cause a false negative."""
        fingerprint, bucket, alt_bucket = self._locate(hash_value)
        if not (
            self._replace(bucket, fingerprint, 0)
            or self._replace(alt_bucket, fingerprint, 0)
        ):
            self.stash.remove(min(bucket, alt_bucket) << 16 | fingerprint)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        fingerprints, buckets, alt_buckets = self._locate(hashes)
        slot_matches = (self._slots[buckets] == fingerprints[:, None]) | (
            self._slots[alt_buckets] == fingerprints[:, None]
        )
        return slot_matches.any(axis=1) | np.isin(
            np.minimum(buckets, alt_buckets) << 16 | fingerprints, self.stash
        )
