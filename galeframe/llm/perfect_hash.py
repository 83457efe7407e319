"""Minimal perfect hashing of 128-bit keys using about three bits per key (BBHash; Limasset et al., SEA 2017).

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are rehashed into a
smaller array at the next level. A key's slot is the rank of its bit: the number of set bits before it.
"""

from itertools import pairwise
from typing import Self

import numpy as np

from galeframe.llm.arrays import sizes_to_offsets, splitmix64_mix

WORD_DTYPE = np.dtype("<u8")
BITS_PER_KEY = 2
NO_SLOT = -1


class PerfectHash:
    """Maps the ``n`` keys it was built from to slots ``0`` to ``n - 1``. Each key is a row of two 64-bit words."""

    def __init__(self, words: np.ndarray, level_bounds: list[int]):
        self.words = words
        self.level_bounds = level_bounds
        self._set_before = sizes_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> Self:
        """Build a perfect hash from ``keys``, which must be distinct."""
        levels = [np.empty(0, bool)]
        while len(keys):
            num_bits = -(-BITS_PER_KEY * len(keys) // 64) * 64
            positions = _hash_to_positions(keys, len(levels) - 1, num_bits)
            levels.append(np.bincount(positions, minlength=num_bits) == 1)
            keys = keys[~levels[-1][positions]]
        words = np.packbits(np.concatenate(levels), bitorder="little").view(WORD_DTYPE)
        return cls(words, np.cumsum([len(level) for level in levels]).tolist())

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to an arbitrary slot or to ``NO_SLOT``."""
        slots = np.full(len(keys), NO_SLOT)
        pending_indices = np.arange(len(keys))
        for level, (start, stop) in enumerate(pairwise(self.level_bounds)):
            word_indices, bit_offsets = np.divmod(
                start + _hash_to_positions(keys[pending_indices], level, stop - start),
                64,
            )
            prefix_bits = self.words[word_indices] << (63 - bit_offsets).astype(
                np.uint64
            )
            is_set = prefix_bits >> 63 == 1
            slots[pending_indices[is_set]] = (
                self._set_before[word_indices] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending_indices = pending_indices[~is_set]
            if not len(pending_indices):
                break
        return slots


def _hash_to_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (
        splitmix64_mix(splitmix64_mix(keys[:, 0] + np.uint64(level)) ^ keys[:, 1])
        % np.uint64(num_bits)
    ).astype(np.int64)
