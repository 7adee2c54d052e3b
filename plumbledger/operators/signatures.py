"""Prefix-filter signatures: join keys that any two similar texts are guaranteed to share.

The matched characters of two texts form a common subsequence, and a high similarity allows each
text only a few unmatched characters: its *slack*. The `depth` rarest characters of that
subsequence are therefore among the `depth + slack` rarest of either text, and appear in the same
order in both. Each text emits those short subsequences as its *signatures*.

For example, with depth 2 and slack 1, the three rarest characters of 'jazzy' are 'jzz', giving the
signatures 'jz' and 'zz'. A similar text missing any one character still emits one of them.

Because signatures preserve character order, they are selective even for a 26-letter alphabet.
Their depth increases with table size, and they terminate early once their characters are rare
enough that few other texts can share them.

Long texts over a small alphabet share all short subsequences. However, the similarity function
seeds each matching block in such a text from one of its few rare characters, so a high score
requires a few long blocks. Two of these *repetitive* texts become a candidate pair only if they
share an n-gram of `_STRETCH` characters.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.similarity import (
    LONG_TEXT_THRESHOLD,
    max_matching_blocks,
    stretches,
)

# 64-bit bitmaps of the characters that occur at least once, twice and three times in a text.
BITMAPS = ("once", "twice", "thrice")

# Epsilon that keeps floating-point error from pushing a value past an integer bound.
MARGIN = 1e-6

# Maximum number of characters to rank and collect. Unranked characters count as the rarest.
_RANKED_CHARACTERS = 20_000

# Each ranked character is mapped to a code point that encodes its rank and its rarity in bits.
_FIRST_CODE, _RARITY_LEVELS = 0x10000, 32

# Texts with up to this much slack get full-depth signatures; longer texts get a lower depth.
_FULL_DEPTH_SLACK = 10

# A character with at least this many bits of rarity is a blocking key on its own.
_BLOCK_RARITY = 7

_MAX_TEXT_LENGTH = 2**31 - 1
_STRETCH = 8


class _LengthBand(NamedTuple):
    """The signature `depth` for pairs whose longer text has `shortest` to `longest` characters."""

    shortest: int
    longest: int
    depth: int


@dataclass(frozen=True)
class SignatureScheme:
    """Signature generator fitted to a table of texts and a similarity threshold."""

    threshold: float
    size: int
    frequencies: dict[str, int]
    depth: int
    has_long_texts: bool

    @classmethod
    def fit(
        cls, texts: DataFrame, threshold: float, depth: int | None
    ) -> SignatureScheme:
        """Compute the text count and character frequencies, and choose `depth` if not given."""
        # Append a "short" or "long" token to each text to count the texts in the same pass.
        length_class = F.when(
            F.length("text") < LONG_TEXT_THRESHOLD, "short"
        ).otherwise("long")
        character = F.explode(F.array_append(F.split("text", ""), length_class)).alias(
            "character"
        )
        counts = texts.select(character).groupBy("character").count()
        order_by = [F.length("character") == 1, F.desc("count"), "character"]
        frequencies = dict(
            reversed(counts.orderBy(*order_by).limit(_RANKED_CHARACTERS).collect())
        )
        long_text_count = frequencies.pop("long", 0)
        text_count = frequencies.pop("short", 0) + long_text_count
        depth = depth or max(2, round(math.log10(text_count + 1)) - 1)
        return cls(threshold, text_count, frequencies, depth, long_text_count > 1)

    @property
    def budget(self) -> int:
        """Maximum signatures per text and band, unless the text's length exceeds this number."""
        return math.comb(self.depth + _FULL_DEPTH_SLACK, self.depth)

    def signatures(self, texts: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the shorter and longer sides of the join, with one row per text and `signature`.

        The `text` column is replaced by its `length` and its `BITMAPS`.
        """
        passthrough_cols = [
            *(name for name in texts.columns if name != "text"),
            "length",
            *BITMAPS,
        ]
        if not self.has_long_texts:
            profiles = self._profiles(texts)
            return tuple(
                self._subsequences(profiles, passthrough_cols, as_longer)
                for as_longer in (False, True)
            )

        min_matched = (
            F.length("text") * (self.threshold / (2 - self.threshold)) - MARGIN
        )
        is_repetitive = (
            min_matched > max_matching_blocks("text") * (_STRETCH - 1)
        ).eqNullSafe(True)
        profiles = self._profiles(texts.withColumn("repetitive", is_repetitive))
        ngram_hashes = F.array_distinct(
            F.transform(stretches("text", _STRETCH), lambda s: F.xxhash64(s))
        )
        ngram_signatures = profiles.filter("repetitive").select(
            *passthrough_cols, F.explode(ngram_hashes)
        )
        # Invert the subsequence signatures of repetitive texts so two such texts do not join on them.
        joins_both_kinds = f"length >= {LONG_TEXT_THRESHOLD} AND NOT repetitive"
        signature_exprs = {
            False: "if(repetitive, ~signature, signature)",
            True: f"explode(if({joins_both_kinds}, array(signature, ~signature), array(signature)))",
        }
        return tuple(
            self._subsequences(profiles, [*passthrough_cols, "repetitive"], as_longer)
            .selectExpr(*passthrough_cols, f"{signature_expr} AS signature")
            .union(ngram_signatures)
            for as_longer, signature_expr in signature_exprs.items()
        )

    def blocks(self, texts: DataFrame) -> DataFrame:
        """Return one row per text and `block`, a blocking key of at most two characters.

        That limit is independent of table size. `first` and `last` are the zero-based rarity ranks
        of those characters within the text.
        """
        min_matched = (
            f"ceil(length * {self.threshold / (2 - self.threshold)}D - {MARGIN}D)"
        )
        first_char = "by_rarity[first]"
        last_char = "by_rarity[last]"
        is_rare = f"{_unpack_code(first_char)} % {_RARITY_LEVELS} >= {_BLOCK_RARITY}"
        last_indices = (
            "sequence(first + int(slack < length - 1), least(slack + 1, length - 1))"
        )
        char_order = (
            f"sign({_unpack_position(last_char)} - {_unpack_position(first_char)})"
        )
        return (
            self._profiles(texts)
            .selectExpr("*", f"length - greatest(int({min_matched}), 1) AS slack")
            .selectExpr("*", "explode(sequence(0, slack)) AS first")
            .selectExpr(
                "*", f"explode(if({is_rare}, array(first), {last_indices})) AS last"
            )
            .withColumn(
                "block",
                F.expr(
                    f"xxhash64({_unpack_code(first_char)}, {_unpack_code(last_char)}, {char_order})"
                ),
            )
            .select(*texts.columns, "first", "last", "block")
        )

    def codes(self, code_points: np.ndarray) -> np.ndarray:
        """Encode code points locally within a task. Rarer characters get smaller codes."""
        ranked_points = [*map(ord, "".join(self.frequencies))]
        lookup_table = np.arange(
            max([code_points.max(), *ranked_points]) + 1, dtype=np.int32
        )
        lookup_table[ranked_points] = self._ranked_codes()[: len(ranked_points)]
        return lookup_table[code_points]

    def _ranked_codes(self) -> list[int]:
        return [
            _FIRST_CODE + rank * _RARITY_LEVELS + self._rarity(count)
            for rank, count in enumerate(self.frequencies.values())
        ]

    def _subsequences(
        self, profiles: DataFrame, passthrough_cols: list[str], as_longer: bool
    ) -> DataFrame:
        bands = self._bands()
        retained_cols = [*passthrough_cols, "depth", "slack", "rarest"]
        df = self._rarest(profiles, bands, as_longer).selectExpr(
            *retained_cols,
            "bigint(shortest) AS signature",
            "0 AS skipped",
            "-1 AS place",
            f"{self.size.bit_length()} AS bits_wanted",
        )
        # Each step appends one character to the signature, skipping at most `slack` in total. Using
        # only a character's first occurrence after the previous one avoids duplicate signatures.
        for step in range(max(band.depth for band in bands)):
            should_extend = f"({step} < depth AND bits_wanted > 0)"
            next_char = f"if({should_extend}, rarest[{step} + skipped], NULL)"
            skip_counts = F.expr(
                f"sequence(skipped, if({should_extend}, slack, skipped))"
            )
            df = (
                df.withColumn("skipped", F.explode(skip_counts))
                .filter(f"NOT {should_extend} OR {next_char}.twin <= place")
                .selectExpr(
                    *retained_cols,
                    f"xxhash64(signature, {next_char}.code) AS signature",
                    "skipped",
                    f"{next_char}.place AS place",
                    f"bits_wanted - coalesce({next_char}.code % {_RARITY_LEVELS}, 0) AS bits_wanted",
                )
            )
        return df.select(*passthrough_cols, "signature")

    def _bands(self) -> list[_LengthBand]:
        """Group text lengths into bands by the maximum depth that fits the signature budget."""

        def get_max_depth(length: int) -> int:
            min_matched = math.ceil(
                length * self.threshold / (2 - self.threshold) - MARGIN
            )
            slack = length - min_matched
            depths = (
                d
                for d in range(self.depth, 1, -1)
                if math.comb(slack + d, d) <= self.budget
            )
            return min(min_matched, next(depths, 1))

        bands = []
        for depth, group in itertools.groupby(range(1_000), get_max_depth):
            lengths = list(group)
            bands.append(_LengthBand(lengths[0], lengths[-1], depth))
        return [*bands[:-1], bands[-1]._replace(longest=_MAX_TEXT_LENGTH)]

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Add `length`, the bitmaps and `by_rarity`, a sorted array of packed (code, position)."""
        codes = "".join(map(chr, self._ranked_codes()))
        characters = F.split(F.translate("text", "".join(self.frequencies), codes), "")
        packed = "transform(characters, (c, place) -> shiftleft(bigint(ascii(c)), 32) | place)"

        def build_duplicates_sql(chars: str) -> str:
            return f"filter({chars}, (c, i) -> {_unpack_code('c')} = {_unpack_code(f'get({chars}, i - 1)')})"

        def build_bitmap_sql(chars: str) -> str:
            bit = f"shiftleft(1L, int({_unpack_code('c')} div {_RARITY_LEVELS} % 64))"
            return f"aggregate({chars}, 0L, (bits, c) -> bits | {bit})"

        # Generators prevent the optimizer from inlining these expressions into later filters.
        bitmap_inputs = zip(
            ("by_rarity", "repeated", build_duplicates_sql("repeated")), BITMAPS
        )
        return (
            texts.withColumn("characters", characters)
            .selectExpr("*", f"explode(array(sort_array({packed}))) AS by_rarity")
            .selectExpr(
                "*",
                f"{build_duplicates_sql('by_rarity')} AS repeated",
                "size(by_rarity) AS length",
            )
            .selectExpr(
                "*",
                *(
                    f"{build_bitmap_sql(chars)} AS {name}"
                    for chars, name in bitmap_inputs
                ),
            )
        )

    def _rarity(self, count: int) -> int:
        """Estimate the bits of selectivity that a character with this count adds to a signature."""
        return min((self.size // count).bit_length(), _RARITY_LEVELS - 1)

    def _rarest(
        self, profiles: DataFrame, bands: list[_LengthBand], as_longer: bool
    ) -> DataFrame:
        """Return one row per text and eligible band, with its `slack` and `rarest` characters.

        The characters are in text order. `twin` is the position of each one's previous occurrence.
        """
        band_structs = ", ".join(f"struct{tuple(band)}" for band in bands)
        if as_longer:
            band_filter = "length BETWEEN shortest AND longest"
            min_matched = f"length * {self.threshold / (2 - self.threshold)}D"
        else:
            band_filter = "length <= longest"
            min_matched = (
                f"(length + greatest(length, shortest)) * {self.threshold / 2}D"
            )
        slack = F.expr(f"length - int(ceil({min_matched} - {MARGIN}D))")
        prev_char = "get(by_rarity, i - 1)"
        prev_occurrence = f"if({_unpack_code(prev_char)} = {_unpack_code('c')}, {_unpack_position(prev_char)}, -1)"
        unpack_lambda = f"(c, i) -> struct({_unpack_position('c')} AS place, {_unpack_code('c')} AS code, {prev_occurrence} AS twin)"
        rarest_chars = f"sort_array(transform(slice(by_rarity, 1, depth + slack), {unpack_lambda}))"
        return (
            profiles.selectExpr(
                "*", f"inline(array({band_structs})) AS (shortest, longest, depth)"
            )
            .withColumn("slack", slack)
            .filter(f"{band_filter} AND slack >= 0")
            .selectExpr("*", f"explode(array({rarest_chars})) AS rarest")
        )


def codes_to_ranks(codes: np.ndarray) -> np.ndarray:
    """Convert the `SignatureScheme.codes` of ranked characters to consecutive integers."""
    return codes // _RARITY_LEVELS


def _unpack_code(packed: str) -> str:
    return f"shiftright({packed}, 32)"


def _unpack_position(packed: str) -> str:
    return f"({packed} & {2**32 - 1})"
