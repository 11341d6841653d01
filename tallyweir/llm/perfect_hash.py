"""A minimal perfect hash function that maps n known keys to 0 .. n-1 in about four bits per key.

Each level is a bit array with a bit set at every position that exactly one key hashes to. Colliding
keys fall through to the next level. A key's slot is the rank of its bit, i.e. the number of set
bits before it. See Limasset et al., "Fast and scalable minimal perfect hashing for massive key
sets", 2017.
"""

from dataclasses import dataclass

import numpy as np

from tallyweir.llm.hashing import mix64
from tallyweir.llm.texts import sizes_to_bounds

_WORD_BITS = 64
_BITS_PER_KEY = 2


@dataclass(frozen=True)
class PerfectHash:
    """A minimal perfect hash function stored as one bit array per level.

    ``words`` holds the bits of all levels as 64-bit words, ``marks_before`` the number of set bits
    before each word, and ``level_words`` the number of words in each level.
    """

    words: np.ndarray
    marks_before: np.ndarray
    level_words: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct unsigned 64-bit keys."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash function must be distinct")
        levels = []
        while len(keys):
            num_bits = -(-len(keys) * _BITS_PER_KEY // _WORD_BITS) * _WORD_BITS
            positions = _bit_positions(keys, len(levels), num_bits)
            is_unique = np.bincount(positions, minlength=num_bits) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            keys = keys[~is_unique[positions]]
        level_sizes = np.array([len(level) for level in levels], "<i8")
        words = np.concatenate([np.empty(0, "<u8"), *levels])
        return cls(words, sizes_to_bounds(np.bitwise_count(words))[:-1], level_sizes)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key. Unknown keys map to an arbitrary slot or to -1."""
        slots = np.full(len(keys), -1)
        pending, word_offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.level_words.tolist()):
            word_idx, bit = np.divmod(
                _bit_positions(keys[pending], level, size * _WORD_BITS), _WORD_BITS
            )
            word = self.words[word_offset + word_idx]
            mask = np.uint64(1) << bit.astype(np.uint64)
            rank = self.marks_before[word_offset + word_idx] + np.bitwise_count(
                word & (mask - 1)
            )
            found = word & mask != 0
            slots[pending[found]] = rank[found]
            pending = pending[~found]
            word_offset = word_offset + size
        return slots


def _bit_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    return (mix64(keys, seed=level + 1) % np.uint64(num_bits)).astype(np.int64)
