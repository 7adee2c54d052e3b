"""Deterministic, size-limited sampling for training small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate size of the candidate pool as a multiple of the sample size.
OVERSAMPLING_FACTOR = 20


def sample_training_rows(
    df: DataFrame, size: int, key_cols: list[str], condition: Column | None = None
) -> DataFrame:
    """Sample up to `size` rows matching `condition`, taking the smallest hashes of `key_cols`.

    The input is first downsampled to a candidate pool so that each task does not emit `size` rows.
    `condition` is applied to that pool.
    """
    unit_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2**53
    pool = df.filter(unit_hash * df.count() < OVERSAMPLING_FACTOR * size)
    return (
        (pool if condition is None else pool.filter(condition))
        .orderBy(unit_hash)
        .limit(size)
    )
