"""Encode batches of texts with a pretrained tokenizer, caching each distinct piece.

Texts are split only where the tokenizer is guaranteed to split them too. The pieces therefore
encode to the same ids as the full text, regardless of its length, and most are cache hits.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plumbledger.llm.arrays import lengths_to_bounds, concat_ranges, segment_sums
from plumbledger.llm.batches import byte_slices, text_bytes
from plumbledger.llm.piece_cache import PieceCache
from plumbledger.llm.plain_words import PlainWordFastPath

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Bytes of text per batch and per tokenizer call, sized so the working set fits in the CPU cache.
ENCODING_BATCH_BYTES = 1 << 18
CALL_BYTES = 1024

# Tokenizer settings under which no token spans whitespace or a letter-to-punctuation boundary.
_CHARACTER_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}

# The symbol SentencePiece uses to represent a space.
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

_AFTER_VISIBLE, _AFTER_LETTER = 1, 2


class PieceEncoder:
    """Tokenizer wrapper that caches encoded pieces; see `broadcast_tokenizer`."""

    def __init__(self, file_name: str, content: bytes):
        self.cache = PieceCache()
        self._cut_before: bytes | None = None
        self._plain_words: PlainWordFastPath | None = None
        self._adds_first_space = False
        self._endings = _build_suffix_class_table()
        if file_name.endswith(".model"):
            processor = SentencePieceProcessor(model_proto=content)
            self._encode = partial(processor.encode, num_threads=1)
            if _respects_word_boundaries(processor):
                self._adds_first_space = True
                self._encode = partial(_encode_space_prefixed, processor)
                self._cut_before = bytes(
                    _AFTER_VISIBLE * (byte == ord(" ")) for byte in range(256)
                )
            return
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(content)
        self._cut_before = _build_safe_split_table(config)
        if self._cut_before and PlainWordFastPath.suits(config):
            self._plain_words = PlainWordFastPath(config)
        self._encode = lambda pieces: [
            encoded.ids
            for encoded in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        ]

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        _, counts, bounds = self._pieces(texts)
        return segment_sums(counts, bounds)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        starts, counts, bounds = self._pieces(texts)
        return (
            self.cache.ids.take(concat_ranges(starts, counts)),
            lengths_to_bounds(counts)[bounds],
        )

    def _pieces(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, bounds = text_bytes(texts)
        if self._adds_first_space:
            non_empty = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][non_empty], ord(" "))
            bounds = bounds + lengths_to_bounds(non_empty)
        splits = self._safe_cuts(data, bounds)
        return *self.cache.find(data, splits, self._encode_unseen), np.searchsorted(
            splits, bounds
        )

    def _encode_unseen(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces = pieces.cast(pa.large_string())
        if self._plain_words is None:
            return self._encode_each(pieces)
        is_plain = self._plain_words.among(pieces)
        plain = self._plain_words.encode(pieces.filter(is_plain))
        ids, counts = map(
            np.concatenate, zip(self._encode_each(pieces.filter(~is_plain)), plain)
        )
        order = np.argsort(np.argsort(is_plain, kind="stable"))
        return (
            ids[concat_ranges(lengths_to_bounds(counts)[order], counts[order])],
            counts[order],
        )

    def _encode_each(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        piece_strings = pieces.to_numpy(zero_copy_only=False).tolist()
        ids, counts = [], []
        for batch_slice in byte_slices(pieces, CALL_BYTES):
            encoded = self._encode(piece_strings[batch_slice])
            ids += chain.from_iterable(encoded)
            counts += map(len, encoded)
        return np.fromiter(ids, np.uint32, len(ids)), np.fromiter(
            counts, np.int64, len(counts)
        )

    def _safe_cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        if self._cut_before is None:
            return np.unique(bounds)
        padded = b"  " + data.tobytes() + b" "
        min_class = np.frombuffer(padded.translate(self._cut_before), np.uint8)[2:]
        is_split = min_class != 0
        candidates = np.flatnonzero(is_split)
        bytes_before = np.ndarray(len(min_class), ">u2", padded, strides=1)[candidates]
        is_split[
            candidates[self._endings.take(bytes_before) < min_class.take(candidates)]
        ] = False
        is_split[bounds] = True
        return np.flatnonzero(is_split)


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], file_name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], PieceEncoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get its encoder.

    Accepts a `tokenizers` .json or SentencePiece .model file. For either library, texts are
    pre-split only for BPE tokenizers whose tokens never span two words. Other tokenizers receive
    each text unsplit.
    """
    payload = {"file_name": path, "content": Path(path).read_bytes()}
    return partial(_get_worker_encoder, spark.sparkContext.broadcast(payload))


def _get_worker_encoder(shipped: Broadcast) -> PieceEncoder:
    # Python workers reuse broadcast values across tasks, so the encoder and its cache persist too.
    worker_state = shipped.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = PieceEncoder(**worker_state)
    return worker_state["encoder"]


def _respects_word_boundaries(processor: SentencePieceProcessor) -> bool:
    """Return whether the model only escapes spaces, merges by rank and has no multi-word pieces."""
    probe = (
        "  e\N{COMBINING ACUTE ACCENT}  " + "".join(map(chr, range(1, 0xD800))) + "  "
    )
    ids = list(range(processor.get_piece_size()))
    pieces = processor.id_to_piece(ids)
    return (
        processor.normalize(probe) == f" {probe}".replace(" ", _SPACE_MARK)
        and all(score.is_integer() for score in processor.get_score(ids))
        and _SPACE_MARK in pieces
        and not any(_SPACE_MARK in piece.lstrip(_SPACE_MARK) for piece in pieces)
    )


def _encode_space_prefixed(
    processor: SentencePieceProcessor, pieces: list[str]
) -> list[list[int]]:
    """Strip each piece's leading space and encode it; the model prepends one to non-empty text."""
    space_ids = [processor.piece_to_id(_SPACE_MARK)]
    return [
        ids or space_ids
        for ids in processor.encode([p[1:] for p in pieces], num_threads=1)
    ]


def _build_safe_split_table(config: dict) -> bytes | None:
    """Map each byte to the character class that must precede it for a split to be safe.

    Returns None if the tokenizer has no safe split points.
    """

    def get_steps(component: dict | None, steps_key: str) -> list[dict]:
        return [] if component is None else component.get(steps_key, [component])

    splitters = get_steps(config["pre_tokenizer"], "pretokenizers")
    byte_level = [step for step in splitters if step != _WORD_SPLITTER]
    added = config["added_tokens"]
    if not (
        all(
            step in _CHARACTER_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and all(
            step["type"] == "ByteLevel" and not step["add_prefix_space"]
            for step in byte_level
        )
        and any(
            step == _WORD_SPLITTER or step.get("use_regex", True)
            for step in splitters[:1]
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
    ):
        return None
    reserved = set("".join(token["content"] for token in added))
    min_class = dict.fromkeys(string.punctuation, _AFTER_LETTER)
    if not any(map(str.isspace, reserved)):
        min_class |= dict.fromkeys(" \t\r\n", _AFTER_VISIBLE)
    return bytes(
        0 if chr(byte) in reserved else min_class.get(chr(byte), 0)
        for byte in range(256)
    )


def _build_suffix_class_table() -> np.ndarray:
    """Map the last two bytes of UTF-8 text to the guaranteed class of its final character."""
    classes = np.full((256, 256), _AFTER_VISIBLE, np.uint8)
    for character in map(chr, range(ord("\N{IDEOGRAPHIC SPACE}") + 1)):
        *leading_bytes, last_byte = character.encode()
        prev_byte = leading_bytes[-1] if leading_bytes else slice(None)
        if character.isspace() or character in (
            "\N{MONGOLIAN VOWEL SEPARATOR}",
            _SPACE_MARK,
        ):
            classes[prev_byte, last_byte] = 0
        elif character.lower().isalpha() and len(leading_bytes) < 2:
            classes[prev_byte, last_byte] = _AFTER_LETTER
    return classes.ravel()
