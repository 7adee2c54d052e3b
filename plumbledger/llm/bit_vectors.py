"""Bit vectors with vectorized rank and select queries."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from plumbledger.llm.arrays import lengths_to_bounds

_ONE = np.uint64(1)


class RankedBits(NamedTuple):
    """A bit vector packed into 64-bit `words`; `before` counts the set bits preceding each word."""

    words: np.ndarray
    before: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> RankedBits:
        """Pack booleans into a bit vector, padded with at least one trailing zero bit."""
        words = np.zeros(len(bits) // 64 + 1, "<u8")
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        return cls.over(words)

    @classmethod
    def over(cls, words: np.ndarray) -> RankedBits:
        """Build a rank index over already packed words without copying them."""
        return cls(words, lengths_to_bounds(np.bitwise_count(words)))

    def get(self, positions: np.ndarray) -> np.ndarray:
        """Return whether the bit at each position is set."""
        return (
            self.words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & _ONE == _ONE

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word_idx = positions >> 6
        mask = (_ONE << (positions & 63).view(np.uint64)) - _ONE
        return self.before[word_idx] + np.bitwise_count(self.words[word_idx] & mask)

    def select(self, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the set bit with each zero-based rank."""
        word_idx = np.searchsorted(self.before, ranks, side="right") - 1
        bits = self.words[word_idx]
        local_rank = (ranks - self.before[word_idx]).astype(np.uint8)
        offset = np.zeros(len(ranks), np.uint8)
        for step in np.array([32, 16, 8, 4, 2, 1], np.uint8):
            offset += step * (
                np.bitwise_count(bits << (64 - step - offset)) <= local_rank
            )
        return (word_idx << 6) + offset
