"""A word-level FM-index over one shard of documents (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np

from plumbledger.llm.arrays import lengths_to_bounds, run_start_mask
from plumbledger.llm.bit_vectors import RankedBits

SAMPLE_INTERVAL = 8


class WaveletTree:
    """A wavelet matrix (one bit vector per level) for rank and access queries on a sequence."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        self._levels: list[tuple[int, RankedBits, int]] = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_set = symbols & (1 << bit) != 0
            left = symbols.compress(~is_set)
            right = symbols.compress(is_set)
            self._levels.append((bit, RankedBits.of(is_set), len(left)))
            symbols = np.concatenate([left, right])

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before the corresponding position."""
        bounds = np.stack([np.zeros_like(positions), positions])
        for bit, bits, n_zeros in self._levels:
            ones = bits.rank(bounds)
            bounds = np.where(symbols & (1 << bit) != 0, n_zeros + ones, bounds - ones)
        return bounds[1] - bounds[0]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the symbol at each position."""
        symbols = np.zeros_like(positions)
        for bit, bits, n_zeros in self._levels:
            is_set = bits.get(positions)
            ones = bits.rank(positions)
            symbols |= is_set.astype(np.int64) << bit
            positions = np.where(is_set, n_zeros + ones, positions - ones)
        return symbols


class FMIndex:
    """A phrase search index over documents encoded as word ids in `range(vocabulary)`."""

    def __init__(self, words: np.ndarray, bounds: np.ndarray, vocabulary: int):
        # Terminate each document with sentinel 0 so that matches cannot cross document boundaries.
        docs = np.arange(len(bounds) - 1)
        symbols = np.insert(words + 1, bounds[1:], 0)
        suffixes = suffix_array(np.insert(words + len(docs), bounds[1:], docs))
        self._transform = WaveletTree(symbols.take(suffixes - 1), vocabulary + 1)
        self._smaller = lengths_to_bounds(
            np.bincount(symbols, minlength=vocabulary + 1)
        )
        self._doc_starts = bounds[:-1] + docs

        is_sampled = np.zeros(len(symbols), bool)
        is_sampled[::SAMPLE_INTERVAL] = is_sampled[self._doc_starts] = True
        is_sampled = is_sampled.take(suffixes)
        self._sampled = RankedBits.of(is_sampled)
        self._samples = suffixes.compress(is_sampled)

    def search(
        self, words: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first suffix array row and match count for each `words[end - length:end]`.

        Uses backward search. Word id -1 marks a word that is not in the shard's vocabulary.
        """
        last_symbol = words[ends - 1] + 1
        first = self._smaller[last_symbol]
        stop = np.where(last_symbol > 0, self._smaller[last_symbol + 1], first)
        active = np.arange(len(ends))
        for n_matched in range(1, lengths.max(initial=0)):
            active = active[
                (lengths[active] > n_matched) & (first[active] < stop[active])
            ]
            symbol = words[ends[active] - 1 - n_matched] + 1
            rows = self._step_back(symbol, np.stack([first[active], stop[active]]))
            first[active], stop[active] = rows * (symbol > 0)
        return first, stop - first

    def locate(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's document and shard-level word offset by LF-mapping to a sampled row."""
        positions = np.zeros_like(rows)
        pending = np.arange(len(rows))
        for step in range(SAMPLE_INTERVAL):
            sampled = self._sampled.get(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + step
            )
            pending, rows = pending[~sampled], rows[~sampled]
            rows = self._step_back(self._transform.access(rows), rows)
        docs = np.searchsorted(self._doc_starts, positions, side="right") - 1
        return docs, positions - docs

    def _step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return self._smaller[symbols] + self._transform.rank(symbols, rows)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    ranks = symbols.astype(np.int64)
    order = np.arange(len(symbols))
    tied = np.arange(len(symbols))
    prefix_length = 1
    while len(tied):
        suffixes = order.take(tied)
        keys = ranks.take(suffixes) << 32 | ranks.take(
            suffixes + prefix_length, mode="clip"
        )
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes.take(key_order)
        is_run_start = run_start_mask(keys.take(key_order))
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied.compress(~(is_run_start & np.append(is_run_start[1:], True)))
        prefix_length *= 2
    return order
