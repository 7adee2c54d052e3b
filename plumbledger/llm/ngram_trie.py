"""One level of an Elias-Fano n-gram trie (Pibiri and Venturini, 2017).

The nodes of a level are sorted by parent, then by word. `pointers` gives each parent's range of
children. Each child's word id is offset by the last value of the previous range, so the level's
word ids form a single increasing sequence.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from plumbledger.llm import elias_fano
from plumbledger.llm.arrays import lengths_to_bounds

# Log10 probabilities are quantized to multiples of 1 / STEPS_PER_DECADE.
STEPS_PER_DECADE = 32

_SEARCH_CHUNK = 1 << 15


def build_level(
    parents: np.ndarray, n_parents: int, words: np.ndarray, **log_values: np.ndarray
) -> dict[str, np.ndarray]:
    """Encode sorted nodes and their named log10 values as the arrays of one trie level."""
    pointers = lengths_to_bounds(np.bincount(parents, minlength=n_parents))
    extents = np.append(0, words + 1)[pointers[1:]] * (np.diff(pointers) > 0)
    arrays = {
        "pointers": elias_fano.encode(pointers),
        "words": elias_fano.encode(
            np.append(0, lengths_to_bounds(extents)[parents] + words + 1)
        ),
    }
    for name, values in log_values.items():
        quantized = np.rint(values * STEPS_PER_DECADE).astype(np.int64)
        arrays[f"{name}_floor"] = floor = np.array(
            [quantized.min() if len(quantized) else 0]
        )
        arrays[name] = (quantized - floor).astype(
            np.min_scalar_type((quantized - floor).max(initial=0))
        )
    return arrays


class TrieLevel:
    """Searches the arrays from `build_level` without decompressing them."""

    def __init__(self, arrays: Mapping[str, np.ndarray]):
        self._arrays = arrays
        self._pointers = elias_fano.EliasFano(arrays["pointers"])
        self._words = elias_fano.EliasFano(arrays["words"])

    def find(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return the node index of each (parent, word) pair, or -1 if not found."""
        unique_keys, inverse = np.unique(parents << 32 | words, return_inverse=True)
        chunks = np.split(
            unique_keys, range(_SEARCH_CHUNK, len(unique_keys), _SEARCH_CHUNK)
        )
        return np.concatenate([self._search(c >> 32, c & 0xFFFFFFFF) for c in chunks])[
            inverse
        ]

    def steps(self, name: str, nodes: np.ndarray) -> np.ndarray:
        """Return each node's quantized `name` value, in units of 1 / `STEPS_PER_DECADE`."""
        return self._arrays[name][nodes] + self._arrays[f"{name}_floor"]

    def _search(self, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        unique_parents, inverse = np.unique(parents, return_inverse=True)
        start = self._pointers.get(unique_parents)
        stop = self._pointers.get(unique_parents + 1)
        index, is_equal = self._words.successor(
            self._words.get(start)[inverse] + words + 1
        )
        return np.where(is_equal & (index <= stop[inverse]), index - 1, -1)
