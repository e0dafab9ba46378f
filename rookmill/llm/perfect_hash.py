"""A minimal perfect hash function over 128-bit keys (Limasset et al., SEA 2017).

Keys are hashed into a bit array. Collision-free keys set their bit, and colliding keys are rehashed
into a smaller array. A key's slot is its bit's rank (the number of set bits before it), so ``n``
keys map to exactly the slots 0 to ``n - 1``, using about 3.3 bits per key without storing the keys.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from rookmill.llm.batches import lengths_to_offsets

BITS_PER_KEY_AND_LEVEL = 2
# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
MIX_1 = 0xBF58476D1CE4E5B9
MIX_2 = 0x94D049BB133111EB


@dataclass(frozen=True)
class PerfectHash:
    """The concatenated bit arrays of all levels as 64-bit ``words``, and each level's word count."""

    words: np.ndarray
    level_words: list[int]

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        """Build the hash function from distinct keys, each a row of two unsigned 64-bit integers."""
        levels = []
        while len(keys):
            num_bits = 64 * -(-BITS_PER_KEY_AND_LEVEL * len(keys) // 64)
            positions = _hash_to_positions(keys, len(levels), num_bits)
            is_singleton = np.bincount(positions, minlength=num_bits) == 1
            if not is_singleton.any() and len(np.unique(keys, axis=0)) < len(keys):
                raise ValueError("the keys must be distinct")
            levels.append(np.packbits(is_singleton, bitorder="little").view("<u8"))
            keys = keys[~is_singleton[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            [len(level) for level in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys map to an arbitrary slot or -1."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, word_offset in enumerate(lengths_to_offsets(self.level_words)[:-1]):
            if not len(unresolved):
                break
            positions = _hash_to_positions(
                keys[unresolved], level, 64 * self.level_words[level]
            )
            word_index = word_offset + positions // 64
            mask = np.uint64(1) << (positions % 64).astype(np.uint64)
            is_set = (self.words[word_index] & mask) != 0
            ranks = self._set_before[word_index] + np.bitwise_count(
                self.words[word_index] & (mask - 1)
            )
            slots[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
        return slots

    @cached_property
    def _set_before(self) -> np.ndarray:
        return lengths_to_offsets(np.bitwise_count(self.words))


def _hash_to_positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    salt = np.uint64(GOLDEN * (level + 1) % 2**64)
    return (
        _mix_bits(_mix_bits(keys[:, 0] + salt) ^ keys[:, 1]) % np.uint64(num_bits)
    ).astype(np.int64)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 30) * np.uint64(MIX_1)
    values = (values ^ values >> 27) * np.uint64(MIX_2)
    return values ^ values >> 31
