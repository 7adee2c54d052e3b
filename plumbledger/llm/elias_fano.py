"""Elias-Fano encoding of non-decreasing integers.

Uses about 2 + log2(mean gap) bits per value and supports searching without decompression.
"""

from __future__ import annotations

import numpy as np

from plumbledger.llm.bit_vectors import RankedBits


def encode(values: np.ndarray) -> np.ndarray:
    """Encode `values` as 64-bit words: count, low-bit width, low bits, unary-coded high bits."""
    count = len(values)
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(count, 1)).bit_length() - 1, 0), 56)
    value_bytes = values.astype("<u8").view(np.uint8).reshape(-1, 8)
    bits = np.unpackbits(value_bytes[:, : width // 8 + 1], axis=1, bitorder="little")[
        :, :width
    ]
    low = np.zeros(_low_word_count(count, width), "<u8")
    low.view(np.uint8)[: -(-bits.size // 8)] = np.packbits(bits, bitorder="little")
    high = np.zeros(count + (max_value >> width) + 1, bool)
    high[(values >> width) + np.arange(count)] = True
    return np.concatenate(
        [np.array([count, width], "<u8"), low, RankedBits.of(high).words]
    )


class EliasFano:
    """Reader that queries the output of `encode` in place, e.g. in a memory-mapped file."""

    def __init__(self, words: np.ndarray):
        self._count, self._width = words[:2].tolist()
        low, high = np.split(words[2:], [_low_word_count(self._count, self._width)])
        self._from_byte = np.ndarray(8 * len(low) - 7, "<i8", low, strides=1)
        self._ones = RankedBits.over(high)
        self._zeros = RankedBits.over(~high)

    def __len__(self) -> int:
        return self._count

    def get(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at `indices`."""
        return (self._ones.select(indices) - indices) << self._width | self._low(
            indices
        )

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first element >= each value, and whether it is an exact match."""
        high = values >> self._width
        low = values & ((1 << self._width) - 1)
        first = self._below(high)
        bucket_end = self._below(high + 1)
        stop = bucket_end.copy()
        active = np.flatnonzero(first < bucket_end)
        while len(active):
            left, right = first[active], stop[active]
            middle = (left + right) >> 1
            is_below = self._low(middle) < low[active]
            first[active] = left = np.where(is_below, middle + 1, left)
            stop[active] = right = np.where(is_below, right, middle)
            active = active.compress(left < right)
        return first, (first < bucket_end) & (self._low(first) == low)

    def _below(self, high: np.ndarray) -> np.ndarray:
        """Count the elements whose high bits are less than `high`."""
        zero_rank = np.clip(high - 1, 0, self._zeros.before[-1] - 1)
        return (self._zeros.select(zero_rank) - zero_rank) * (high > 0)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offset = indices * self._width
        return (self._from_byte[bit_offset >> 3] >> (bit_offset & 7)) & (
            (1 << self._width) - 1
        )


def _low_word_count(count: int, width: int) -> int:
    return count * width // 64 + 2
