"""A cache of encoded text pieces with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbledger.llm.arrays import lengths_to_bounds, hash_rows
from plumbledger.llm.batches import to_binary_array

# The cache is cleared when it exceeds either limit, which bounds it to about 150 MB.
MAX_PIECES = 1 << 21
MAX_IDS = 1 << 23

_SLOTS = 1 << 23

# A key packs a piece of up to 23 bytes and its length into three int64s. Longer pieces always miss.
_KEY_BYTES = 24
_KEY_MASKS = (
    (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view("<i8").T.copy()
)

# Encodes distinct pieces, returning their concatenated token ids and the id count per piece.
EncodeFn = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class PieceCache:
    """A direct-mapped hash table from pieces to their token ids, stored contiguously in `ids`.

    Each entry holds a key and a fourth int64 with the offset and count of its ids. Entries are
    stored in insertion order, which keeps frequent pieces close together in memory.
    """

    def __init__(self):
        self._entry_of_slot = np.zeros(_SLOTS, np.int32)
        self._entries = np.zeros((MAX_PIECES, 4), np.int64)
        self.ids = np.zeros(MAX_IDS, np.uint32)
        # Unused slots point to entry 0, the empty piece.
        self.size, self._ids_used = 1, 0

    def find(
        self, data: np.ndarray, offsets: np.ndarray, encode: EncodeFn
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and count in `ids` of each piece delimited by `offsets`.

        Cache misses are encoded and inserted. The result is only valid until the next call.
        """
        if self.size > MAX_PIECES or self._ids_used > MAX_IDS:
            self.size, self._ids_used, self._entry_of_slot[:] = 1, 0, 0
        lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
        keys = _keys(data, offsets[:-1], lengths)
        slots = hash_rows(*keys) & (_SLOTS - 1)
        *cached_keys, id_ranges = self._entries.take(
            self._entry_of_slot.take(slots), axis=0
        ).T
        is_miss = lengths == _KEY_BYTES
        for word, cached_word in zip(keys, cached_keys):
            is_miss |= word != cached_word

        misses = np.flatnonzero(is_miss)
        pieces = pc.dictionary_encode(to_binary_array(data, offsets).take(misses))
        new_entries = self.size + pieces.indices.to_numpy()
        self._append(*encode(pieces.dictionary))
        id_ranges[misses], self._entry_of_slot[slots[misses]] = (
            self._entries[new_entries, -1],
            new_entries,
        )
        fits_in_key = lengths[misses] < _KEY_BYTES
        self._entries[new_entries, :-1] = np.column_stack(
            [word[misses] * fits_in_key for word in keys]
        )
        return id_ranges >> 32, id_ranges & 0xFFFFFFFF

    def _append(self, ids: np.ndarray, counts: np.ndarray) -> None:
        entry_start, id_start = self.size, self._ids_used
        self.size, self._ids_used = entry_start + len(counts), id_start + len(ids)
        self._entries, self.ids = _ensure_capacity(
            self._entries, self.size
        ), _ensure_capacity(self.ids, self._ids_used)
        self._entries[entry_start : self.size, -1] = (
            id_start + lengths_to_bounds(counts)[:-1]
        ) << 32 | counts
        self.ids[id_start : self._ids_used] = ids


def _keys(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    padded = np.append(data, np.zeros(_KEY_BYTES, np.uint8))
    windows = np.ndarray(len(data) + 1, f"V{_KEY_BYTES}", padded, strides=1)
    words = windows[starts].view("<i8").reshape(-1, len(_KEY_MASKS)).T
    keys = [word & masks.take(lengths) for word, masks in zip(words, _KEY_MASKS)]
    keys[-1] |= lengths << 56
    return keys


def _ensure_capacity(array: np.ndarray, rows: int) -> np.ndarray:
    return (
        array
        if rows <= len(array)
        else np.resize(array, (rows + rows // 8, *array.shape[1:]))
    )
