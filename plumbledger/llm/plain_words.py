"""Fast path that encodes single words with a byte-level BPE model, bypassing its pre-tokenizer.

Most previously unseen pieces are a space followed by letters. For these, the pre-tokenizer only
maps bytes to characters, which takes longer than the BPE encoding itself.
"""

from __future__ import annotations

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from plumbledger.llm.arrays import lengths_to_bounds
from plumbledger.llm.batches import text_bytes

_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"
_WORDS_PER_CALL = 64


class PlainWordFastPath:
    """Plain-word encoder for a tokenizer that passes the `suits` compatibility check."""

    def __init__(self, config: dict):
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in merges
        ]
        # Disable the BPE cache: words never repeat, so every lookup would miss.
        self._tokenizer = Tokenizer(models.BPE(vocabulary, pairs, cache_capacity=0))
        self._tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        # Printable bytes map to themselves; the rest map to code points starting at 256.
        self._spelling = np.arange(256, dtype="<u2")
        unprintable = ~np.isin(
            self._spelling, list(map(ord, pre_tokenizers.ByteLevel.alphabet()))
        )
        self._spelling[unprintable] = 256 + np.arange(unprintable.sum())

    @staticmethod
    def suits(config: dict) -> bool:
        """Return whether the tokens of any plain word concatenate to exactly its bytes."""
        model = config["model"]
        added = [token["content"] for token in config["added_tokens"]]
        return (
            config["normalizer"] is None
            and (config["pre_tokenizer"]["type"], model["type"]) == ("ByteLevel", "BPE")
            and not (model["continuing_subword_prefix"] or model["end_of_word_suffix"])
            and not (model["dropout"] or model.get("ignore_merges"))
            and all(
                byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet()
            )
            and not any(token.isspace() or token.strip().isalpha() for token in added)
        )

    @staticmethod
    def among(pieces: pa.Array) -> np.ndarray:
        """Return a boolean mask of the pieces that are plain words."""
        return pc.match_substring_regex(pieces, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )

    def encode(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word."""
        data, bounds = text_bytes(words)
        mapped_text = str(
            np.insert(self._spelling[data], bounds[1:], ord(" ")), "utf-16-le"
        )
        starts = (bounds + np.arange(len(bounds)))[::_WORDS_PER_CALL].tolist()
        chunks = (mapped_text[start:stop] for start, stop in pairwise([*starts, None]))
        encoded = (
            self._tokenizer.encode_batch_fast([chunk])[0].ids for chunk in chunks
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        return ids, np.diff(
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), bounds)
        )
