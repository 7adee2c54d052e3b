"""Vectorized word splitting for batches of texts."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plumbledger.llm.arrays import lengths_to_bounds
from plumbledger.llm.batches import to_binary_array, text_bytes

NUM_CODE_POINTS = 0x110000


def _byte_class(pattern: bytes) -> bytes:
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


# Word byte lookup tables. Both exclude ASCII whitespace; the second excludes ASCII punctuation too.
NON_SPACE = _byte_class(rb"[^\x20\x09-\x0D]")
NON_PUNCTUATION = _byte_class(rb"[0-9a-z\x80-\xFF]")


class Words(NamedTuple):
    """The words in a batch of texts, with those of text `i` at `bounds[i]:bounds[i + 1]`.

    `starts`, `ends` and `text_bounds` are offsets from the start of the batch.
    """

    spelled: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = pc.dictionary_encode(self.spelled)
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(texts: pa.Array, word_bytes: bytes = NON_SPACE) -> Words:
    """Lowercase A-Z and return the runs of `word_bytes` as binary values with byte offsets."""
    data, text_bounds = text_bytes(texts)
    lowered = data.tobytes().lower()
    splits, word_idx = _find_runs(
        np.frombuffer(lowered.translate(word_bytes), bool), text_bounds
    )
    words = to_binary_array(np.frombuffer(lowered, np.uint8), splits).take(word_idx)
    return _build_words(words, splits, word_idx, text_bounds)


def split_by_class(texts: pa.Array, classes: np.ndarray) -> Words:
    """Split texts into runs of characters with the same non-zero class, with code point offsets.

    `classes` must have an entry for every code point.
    """
    codes, text_bounds = code_points(texts)
    splits, word_idx = _find_runs(classes.take(codes), text_bounds)
    data, _ = text_bytes(texts)
    words = to_binary_array(data, character_starts(data)[splits]).take(word_idx)
    return _build_words(words.cast(pa.string()), splits, word_idx, text_bounds)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the bounds of each text."""
    utf32 = str(text_bytes(texts)[0], "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32, "<u4"), lengths_to_bounds(
        pc.utf8_length(texts).to_numpy()
    )


def character_starts(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def all_characters() -> np.ndarray:
    """Return every code point as a one-character string, for building character class tables."""
    return np.arange(NUM_CODE_POINTS, dtype=np.uint32).view("U1")


def _find_runs(
    classes: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_run_start = np.ones(len(classes) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_run_start[1:-1])
    is_run_start[text_bounds] = True
    splits = np.flatnonzero(is_run_start)
    return splits, np.flatnonzero(classes.take(splits[:-1]) != 0)


def _build_words(
    words: pa.Array, splits: np.ndarray, word_idx: np.ndarray, text_bounds: np.ndarray
) -> Words:
    starts = splits.take(word_idx)
    return Words(
        words,
        starts,
        splits.take(word_idx + 1),
        np.searchsorted(starts, text_bounds),
        text_bounds,
    )
