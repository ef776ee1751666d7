"""Minimal perfect hashing of 128-bit keys, using about 3.3 bits per key.

The construction is from Limasset et al., "Fast and Scalable Minimal Perfect Hashing for Massive
Key Sets" (2017). Each level sets a bit for every collision-free key and passes colliding keys to
the next level. A key's slot is the rank of its bit.
"""

from __future__ import annotations

import numpy as np

from planremit.llm.arrays import sizes_to_bounds, mix64

BITS_PER_KEY = 2


def _hash_positions(
    high: np.ndarray, low: np.ndarray, level: int, size: int
) -> np.ndarray:
    return (mix64(mix64(high + np.uint64(level)) + low) % np.uint64(size)).view(
        np.int64
    )


class PerfectHash:
    """One-to-one mapping of `n` keys, given as two arrays of 64-bit halves, onto `range(n)`."""

    def __init__(self, level_sizes: list[int], bits: bytes) -> None:
        self.level_sizes = level_sizes
        self.bits = bits
        self._words = np.frombuffer(bits, "<u8")
        self._ranks = sizes_to_bounds(np.bitwise_count(self._words).astype(np.int64))

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> PerfectHash:
        """Build a perfect hash for the given keys, which must be distinct."""
        levels: list[np.ndarray] = []
        while len(high):
            size = 64 * (len(high) * BITS_PER_KEY // 64 + 1)
            positions = _hash_positions(high, low, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            collided = ~levels[-1][positions]
            high, low = high[collided], low[collided]
        bits = b"".join(
            np.packbits(level, bitorder="little").tobytes() for level in levels
        )
        return cls([len(level) for level in levels], bits)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            position = level_offset + _hash_positions(
                high[pending], low[pending], level, size
            )
            word = self._words[position >> 6]
            bit = np.uint64(1) << (position & 63).view(np.uint64)
            is_set = word & bit != 0
            rank = self._ranks[position >> 6] + np.bitwise_count(
                word & (bit - np.uint64(1))
            )
            slots[pending[is_set]] = rank[is_set]
            pending = pending[~is_set]
            level_offset = level_offset + size
        return slots
