"""A cuckoo filter over hashed keys, filled and searched in whole arrays."""

from __future__ import annotations

import numpy as np

SLOTS = 4
#: Above this share of used slots a filter is built anew with more buckets.
FULL = 0.85


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each key has two buckets.

    Keys are unsigned 64-bit hashes. A key that was added is always found, and
    others are found about once in 8,000 times. Keys may be removed again, but
    only keys that were added.
    """

    def __init__(self, table: np.ndarray):
        self.table = table.reshape(-1, SLOTS)

    @classmethod
    def for_size(cls, n: int) -> CuckooFilter:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, n) / (SLOTS * FULL * 0.8)))))
        return cls(np.zeros((buckets, SLOTS), dtype=np.uint16))

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        return cls(np.frombuffer(data, dtype="<u2").copy())

    def to_bytes(self) -> bytes:
        return self.table.astype("<u2").tobytes()

    def has_room_for(self, n: int) -> bool:
        return np.count_nonzero(self.table) + n <= FULL * self.table.size

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprint (never 0) and first bucket of each key."""
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        return prints, (keys & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        spread = (prints.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        return bucket ^ (spread & np.uint64(len(self.table) - 1)).astype(np.int64)

    def add(self, keys: np.ndarray) -> bool:
        """Add different keys; False if some found no place (then build a larger filter)."""
        prints, bucket = self._places(keys)
        rng = np.random.default_rng(0)
        for _ in range(1000):
            if not len(prints):
                return True
            # One key for each bucket at a time; the others wait for the next pass.
            _, turn = np.unique(bucket, return_index=True)
            p, b = prints[turn], bucket[turn]
            free = self.table[b] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), rng.integers(0, SLOTS, len(b)))
            out = self.table[b, slot]
            self.table[b, slot] = p
            moved = out > 0
            waiting = np.ones(len(prints), dtype=bool)
            waiting[turn] = False
            prints = np.concatenate([prints[waiting], out[moved]])
            bucket = np.concatenate([bucket[waiting], self._other(out[moved], b[moved])])
        return False

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, bucket = self._places(keys)
        here = (self.table[bucket] == prints[:, None]).any(axis=1)
        return here | (self.table[self._other(prints, bucket)] == prints[:, None]).any(axis=1)

    def remove(self, keys: np.ndarray) -> None:
        """Remove different keys that were added."""
        prints, bucket = self._places(keys)
        for _ in range(2):  # in their first buckets, then in their others
            left = np.arange(len(prints))
            gone = np.zeros(len(prints), dtype=bool)
            while len(left):
                _, turn = np.unique(bucket[left], return_index=True)
                i = left[turn]
                same = self.table[bucket[i]] == prints[i][:, None]
                hit = same.any(axis=1)
                self.table[bucket[i[hit]], same[hit].argmax(axis=1)] = 0
                gone[i[hit]] = True
                left = np.delete(left, turn)
            prints, bucket = prints[~gone], self._other(prints[~gone], bucket[~gone])
