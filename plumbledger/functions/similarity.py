"""Ratcliff-Obershelp string similarity: 2 * matching characters / combined length."""

from __future__ import annotations

from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

DISPLAY_DECIMALS = 3

# difflib's autojunk threshold: when the second string is at least this long, characters that
# occur in it more than (length // 100 + 1) times cannot seed a match.
LONG_TEXT_THRESHOLD = 200

_SCORE_SCHEMA = StructType(
    [StructField("exact", DoubleType()), StructField("shown", DoubleType())]
)


def similarity(a: Column | str, b: Column | str, min_score: float = 0.0) -> Column:
    """Score two non-null strings, returning a struct of the `exact` and rounded `shown` scores.

    The metric is not symmetric: swapping the arguments can change it. Both fields are null for a
    score below `min_score`, which allows most such pairs to be pruned before full matching.
    `shown` is rounded on the score's binary value, whereas Spark uses its decimal representation.
    """

    @F.arrow_udf(_SCORE_SCHEMA)
    def score(left: pa.Array, right: pa.Array) -> pa.Array:
        exact = [
            ratio(x, y, min_score) for x, y in zip(left.to_pylist(), right.to_pylist())
        ]
        rounded = [value and round(value, DISPLAY_DECIMALS) for value in exact]
        fields = [pa.array(values, pa.float64()) for values in (exact, rounded)]
        return pa.StructArray.from_arrays(fields, _SCORE_SCHEMA.names)

    # Marked nondeterministic only so that a filter on the score does not re-evaluate the UDF.
    return score.asNondeterministic()(a, b)


def max_matching_blocks(text: Column | str) -> Column:
    """Return an upper bound on matching blocks for a long second string; null for a short one.

    Every block is seeded by one of the string's rare characters, except for a common prefix.
    """
    max_rare_count = (F.length(text) / 100).cast("int") + 1
    frequent_pattern = F.format_string(r"(?s)(.)\1{%d,}+", max_rare_count)
    rare_chars = F.regexp_replace(
        F.array_join(F.sort_array(F.split(text, "")), ""), frequent_pattern, F.lit("")
    )
    return F.when(F.length(text) >= LONG_TEXT_THRESHOLD, F.length(rare_chars) + 1)


def stretches(text: Column | str, length: int) -> Column:
    """Return all overlapping character n-grams of the given length."""
    return F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."))


def ratio(a: str, b: str, min_score: float = 0.0) -> float | None:
    """Return the similarity of two strings, or None if it is below `min_score`.

    Two upper bounds, checked cheapest first, prune most dissimilar pairs before full matching.
    """
    if a == b:
        return 1.0
    if min_score:
        total_length = len(a) + len(b)
        if (total_length - len(set(a) ^ set(b))) / total_length < min_score:
            return None
        if 2 * _lcs_length(a, b) / total_length < min_score:
            return None
    score = SequenceMatcher(None, a, b).ratio()
    return score if score >= min_score else None


def _lcs_length(a: str, b: str) -> int:
    """Return the longest common subsequence length, an upper bound on matching characters.

    Uses the bit-vector algorithm of Crochemore, Iliopoulos, Pinzon and Reid (2001).
    """
    char_masks: dict[str, int] = {}
    for index, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << index
    unmatched = full_mask = (1 << len(a)) - 1
    for char in b:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(a) - unmatched.bit_count()
