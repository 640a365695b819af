"""Hashed word shingles of many texts at once, in numpy arrays.

Words are runs of letters and digits, with A-Z in lower case. A shingle is five
words in a row; a text with fewer words has one shingle of them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WORDS = 5
#: Bytes of text worked on at once; a longer text is worked on alone.
CHUNK_BYTES = 1 << 20
#: Texts worked on at once; their number shares 64 bits with 48 bits of a hash.
CHUNK_TEXTS = 1 << 15
HASH_BITS = np.uint64(48)

_BASE = 0x9E3779B97F4A7C15
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Turns texts into the shingles of each, with their counts."""

    def __init__(self) -> None:
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self._up) < n:
            self._up = _powers(_BASE, n)
            self._down = _powers(pow(_BASE, -1, 1 << 64), n)

    def chunks(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For runs of texts: number of texts, and by text and hash the text's
        place in the run, the shingle (48 bits) and its count in the text."""
        waiting: list[bytes] = []
        size = 0
        for text in texts:
            waiting.append((text or "").encode("utf-8", "surrogatepass"))
            size += len(waiting[-1])
            if size >= CHUNK_BYTES or len(waiting) == CHUNK_TEXTS:
                yield len(waiting), *self._shingles(waiting)
                waiting, size = [], 0
        if waiting:
            yield len(waiting), *self._shingles(waiting)

    def _shingles(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", dtype=np.uint8)
        self._grow(len(data) + 1)
        edges = np.flatnonzero(np.diff(_IS_WORD[data].astype(np.int8))) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[: len(data)])])
        hashes = mixed((sums[ends] - sums[starts]) * self._down[starts])
        text_ends = np.cumsum([len(t) + 1 for t in texts])
        owner = np.searchsorted(text_ends, starts, side="left")
        n_words = np.bincount(owner, minlength=len(texts))
        rolling = np.zeros(max(0, len(hashes) - WORDS + 1), dtype=np.uint64)
        for i in range(WORDS):
            rolling = rolling * np.uint64(_BASE) + hashes[i : i + len(rolling)]
        whole = owner[: len(rolling)] == owner[WORDS - 1 :] if len(rolling) else np.zeros(0, dtype=bool)
        values, owners = [rolling[whole]], [owner[: len(rolling)][whole]]
        first = np.cumsum(n_words) - n_words
        for n in range(1, WORDS):
            few = np.flatnonzero(n_words == n)
            value = np.full(len(few), n, dtype=np.uint64)
            for i in range(n):
                value = value * np.uint64(_BASE) + hashes[first[few] + i]
            values.append(value)
            owners.append(few)
        keys = (np.concatenate(owners).astype(np.uint64) << HASH_BITS) | (mixed(np.concatenate(values)) >> np.uint64(16))
        keys, counts = np.unique(keys, return_counts=True)
        return (keys >> HASH_BITS).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts
