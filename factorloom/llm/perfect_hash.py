"""A minimal perfect hash that maps ``n`` known keys to slots 0 to ``n - 1``, using about 3.3 bits per key.

Keys are hashed into a bit array. A key with no collision sets its bit; colliding keys are rehashed into
a smaller array at the next level. A key's slot is the number of set bits before its own (Limasset et al.,
"Fast and Scalable Minimal Perfect Hashing for Massive Key Sets", 2017).
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

from factorloom.llm.ragged import lengths_to_offsets, hash_integers

KEYS_PER_WORD = 32
# Each level places about 60% of the remaining keys, so distinct keys are all placed well before this limit.
MAX_LEVELS = 100


def hash_keys(strings: Iterable[bytes]) -> np.ndarray:
    """Return the 128-bit hash of each string as a row of two signed 64-bit integers."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings)), "<i8").reshape(
        -1, 2
    )


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    halves = keys.view(np.uint64)
    return (
        hash_integers(halves[:, 0] ^ hash_integers(halves[:, 1] + level))
        % (64 * n_words)
    ).astype(np.int64)


class PerfectHash:
    """``bits`` holds the concatenated levels as 64-bit words, and ``levels`` holds their lengths in words."""

    def __init__(self, bits: np.ndarray, levels: np.ndarray):
        self.bits, self.levels = bits, levels
        self._set_before = lengths_to_offsets(np.bitwise_count(bits.view(np.uint64)))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys) or not levels:
            if len(levels) == MAX_LEVELS:
                raise ValueError("The keys of a perfect hash must be distinct")
            n_words = 1 + len(keys) // KEYS_PER_WORD
            positions = _bit_positions(keys, len(levels), n_words)
            is_singleton = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(is_singleton, bitorder="little").view("<i8"))
            keys = keys[~is_singleton[positions]]
        return cls(np.concatenate(levels), np.array([len(level) for level in levels]))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to arbitrary slots, so the caller must verify the match."""
        slots = np.zeros(len(keys), np.int64)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.levels.tolist()):
            word_index, bit_index = np.divmod(
                64 * word_offset + _bit_positions(keys[pending], level, n_words), 64
            )
            prefix_bits = self.bits.view(np.uint64)[word_index] << (
                63 - bit_index
            ).astype(np.uint64)
            is_hit = prefix_bits >> 63 == 1
            slots[pending[is_hit]] = (
                self._set_before[word_index[is_hit]]
                + np.bitwise_count(prefix_bits[is_hit])
                - 1
            )
            pending = pending[~is_hit]
            word_offset = word_offset + n_words
        return slots
