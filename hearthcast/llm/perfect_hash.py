"""A minimal perfect hash function that maps n known keys to 0..n - 1 without storing them.

Keys are hashed into a bit array. Keys without a collision set their bit, and colliding keys are
rehashed into a smaller array at the next level. A key's slot is the rank of its bit, i.e. the
number of set bits before it. This takes about 3.3 bits per key (Limasset et al., "Fast and
scalable minimal perfect hashing", 2017).
"""

from typing import NamedTuple

import numpy as np

from hearthcast.llm.arrays import lengths_to_offsets, splitmix64_finalize

_BITS_PER_KEY = 2


def _hash_to_slot(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (
        splitmix64_finalize(splitmix64_finalize(keys[:, 0] + level) ^ keys[:, 1]) % size
    ).view(np.int64)


class PerfectHash(NamedTuple):
    """A minimal perfect hash over keys given as the rows of an ``(n, 2)`` uint64 array."""

    level_sizes: list[int]
    bits: bytes

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function. The keys must be distinct."""
        level_sizes, bits = [], b""
        while len(keys):
            size = 64 * (1 + _BITS_PER_KEY * len(keys) // 64)
            positions = _hash_to_slot(keys, len(level_sizes), size)
            is_singleton = np.bincount(positions, minlength=size) == 1
            level_sizes.append(size)
            bits += np.packbits(is_singleton, bitorder="little").tobytes()
            keys = keys[~is_singleton[positions]]
        return cls(level_sizes, bits)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. An unknown key maps to -1 or to the slot of some known key."""
        words = np.frombuffer(self.bits, "<u8")
        word_ranks = lengths_to_offsets(np.bitwise_count(words))
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_offset = 0
        for level, size in enumerate(self.level_sizes):
            word, bit = np.divmod(
                level_offset + _hash_to_slot(keys[pending], level, size), 64
            )
            prefix_bits = words[word] << (63 - bit).view(np.uint64)
            found = prefix_bits >> 63 == 1
            slots[pending[found]] = (
                word_ranks[word] + np.bitwise_count(prefix_bits) - 1
            )[found]
            pending = pending[~found]
            level_offset = level_offset + size
        return slots
