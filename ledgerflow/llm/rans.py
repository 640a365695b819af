"""Range asymmetric numeral system over interleaved lanes, vectorised with numpy.

Symbols are laid out as ``blocks x steps x lanes``. All blocks share one static
frequency table but keep their own lanes, word stream and checkpoint, so any
block can be decoded alone. States are 64-bit and renormalise by 32-bit words.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

SCALE_BITS = 20
SCALE = 1 << SCALE_BITS
LANES = 32
STEPS = 512
LOW = np.uint64(1 << 32)
WORD = np.uint64(32)
BITS = np.uint64(SCALE_BITS)


def frequency_table(symbols: np.ndarray) -> np.ndarray:
    """Frequencies that sum to ``SCALE``, at least 1 for each symbol that occurs."""
    counts = np.bincount(symbols)
    if np.count_nonzero(counts) > SCALE:
        raise ValueError(f"more than {SCALE} different symbols")
    freq = np.where(counts > 0, np.maximum(1, counts * SCALE // max(1, counts.sum())), 0)
    excess = int(freq.sum()) - SCALE
    while excess > 0:  # the raised rare symbols are paid for by the commonest
        top = int(freq.argmax())
        cut = min(excess, int(freq[top]) // 2)
        freq[top] -= cut
        excess -= cut
    freq[int(freq.argmax())] -= excess
    if freq.max() == SCALE:  # a lone symbol leaves one slot to a neighbour that never occurs
        freq = np.append(freq, 1)
        freq[int(freq.argmax())] -= 1
    return freq.astype(np.uint64)


def pack_table(freq: np.ndarray) -> bytes:
    used = np.flatnonzero(freq)
    gaps = np.diff(used, prepend=0).astype("<u4")
    return zlib.compress(gaps.tobytes() + freq[used].astype("<u4").tobytes(), 6)


def unpack_table(data: bytes) -> np.ndarray:
    gaps, values = np.frombuffer(zlib.decompress(data), dtype="<u4").reshape(2, -1)
    used = np.cumsum(gaps, dtype=np.int64)
    freq = np.zeros(int(used[-1]) + 1, dtype=np.uint64)
    freq[used] = values
    return freq


@dataclass
class Blocks:
    """Encoded blocks: lane states and words of all, with each block's end and checksum."""

    payload: bytes
    ends: list[int]
    checksums: list[int]


def _shape(n: int) -> tuple[int, int]:
    steps = min(STEPS, max(1, -(-n // LANES)))
    return max(1, -(-n // (steps * LANES))), steps


def encode(symbols: np.ndarray, freq: np.ndarray) -> Blocks:
    blocks, steps = _shape(len(symbols))
    padded = np.full(blocks * steps * LANES, freq.argmax(), dtype=np.int64)
    padded[: len(symbols)] = symbols
    laid = np.ascontiguousarray(padded.reshape(blocks, steps, LANES).transpose(1, 0, 2))
    starts = np.cumsum(freq, dtype=np.uint64) - freq
    state = np.full((blocks, LANES), LOW, dtype=np.uint64)
    words = np.empty(laid.shape, dtype=np.uint32)
    full = np.empty(laid.shape, dtype=bool)
    room = np.uint64(64 - SCALE_BITS)
    for t in range(steps - 1, -1, -1):
        f = freq[laid[t]]
        full[t] = state >= f << room
        words[t] = state.astype(np.uint32)
        state = np.where(full[t], state >> WORD, state)
        quotient = state // f
        state = (quotient << BITS) + (state - quotient * f) + starts[laid[t]]
    words, full = words.transpose(1, 0, 2), full.transpose(1, 0, 2)
    parts = [state[b].astype("<u8").tobytes() + words[b][full[b]].astype("<u4").tobytes() for b in range(blocks)]
    return Blocks(b"".join(parts), np.cumsum([len(p) for p in parts]).tolist(), [zlib.crc32(p) for p in parts])


def decode(coded: Blocks, freq: np.ndarray, n: int, first: int = 0, last: int | None = None) -> np.ndarray:
    """The symbols of blocks ``first`` to ``last`` (exclusive; all by default).

    ``n`` is the number of symbols of all blocks. Raises ValueError where a
    block's bytes don't match its checksum.
    """
    total, steps = _shape(n)
    last = total if last is None else min(last, total)
    bounds = [0, *coded.ends]
    states, streams = [], []
    for b in range(first, last):
        part = coded.payload[bounds[b] : bounds[b + 1]]
        if zlib.crc32(part) != coded.checksums[b]:
            raise ValueError(f"block {b} is damaged")
        states.append(np.frombuffer(part, dtype="<u8", count=LANES))
        streams.append(np.frombuffer(part, dtype="<u4", offset=8 * LANES))
    at = np.cumsum([0, *(len(s) for s in streams)])[:-1]
    stream = np.concatenate([*streams, np.zeros(1, dtype=np.uint32)]).astype(np.uint64)
    state = np.array(states, dtype=np.uint64)
    starts = np.cumsum(freq, dtype=np.uint64) - freq
    by_slot = np.repeat(np.arange(len(freq), dtype=np.int32), freq.astype(np.int64))
    out = np.empty((steps, last - first, LANES), dtype=np.int32)
    for t in range(steps):
        slot = state & np.uint64(SCALE - 1)
        symbol = by_slot[slot.astype(np.int64)]
        out[t] = symbol
        state = freq[symbol] * (state >> BITS) + slot - starts[symbol]
        low = state < LOW
        taken = np.cumsum(low, axis=1)
        where = np.where(low, at[:, None] + taken - 1, len(stream) - 1)
        state = np.where(low, (state << WORD) | stream[where], state)
        at = at + taken[:, -1]
    size = steps * LANES
    return out.transpose(1, 0, 2).reshape(-1)[: min(n, last * size) - first * size]
