"""Bloom filter prefiltering that keeps rows with no possible match out of a join's shuffle."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.operators.skew import is_broadcastable
from plumbledger.sources.workspace import materialize

# Maximum filter size in 64-bit words, regardless of key count. With 4 million keys the false
# positive rate is about 3%; more keys reduce the savings but do not affect correctness.
_WORDS = 1 << 19


class BloomSplit(NamedTuple):
    """Possible matches and definite non-matches. Every input row is in exactly one of the two."""

    possible: DataFrame
    unmatched: DataFrame


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, *keys: str
) -> BloomSplit:
    """Split `df`, without shuffling it, into rows whose key may be in `lookup_df` and the rest.

    Uses a Bloom filter built from the keys of `lookup_df`. Null is treated as a regular key.
    """
    if is_broadcastable(df):
        return BloomSplit(df, df.filter(F.lit(False)))
    dtypes = dict(df.dtypes)
    key_hash = "xxhash64({})".format(
        ", ".join(f"try_cast(`{k}` AS {dtypes[k]})" for k in keys)
    )
    word_index = F.expr(f"shiftright({key_hash}, 18) & {_WORDS - 1}")
    bit_positions = (
        f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    bit_mask = F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )
    bloom_filter = lookup_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(bit_mask) == bit_mask
    return BloomSplit(
        *(
            joined_df.filter(condition).select(*df.columns)
            for condition in (may_match, ~may_match)
        )
    )


def prefilter_by_pairs(df: DataFrame, pairs: DataFrame, prefix: str) -> DataFrame:
    """Return a superset of the rows whose first column is a pair's `<prefix>_a` or `<prefix>_b`.

    Joining on both keys would shuffle a large table twice, so it is filtered once and materialized.
    """
    if is_broadcastable(df):
        return df
    key = df.columns[0]
    pair_keys = pairs.select(
        F.explode(F.array(f"{prefix}_a", f"{prefix}_b")).alias(key)
    )
    return materialize(split_by_bloom_filter(df, pair_keys, key).possible, "paired")
