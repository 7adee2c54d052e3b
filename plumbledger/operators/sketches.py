"""Profile very large tables with fixed-size sketches, without shuffling the tables."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.numbers import total
from plumbledger.functions.text import strip
from plumbledger.operators.frames import union_by_name
from plumbledger.operators.keys import rows_per_key
from plumbledger.operators.skew import find_frequent_values, lookup
from plumbledger.session import run_concurrently
from plumbledger.sources.workspace import materialize

# 2^15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15

# A quantile's rank error is at most 1 / QUANTILE_ACCURACY of its group's row count.
QUANTILE_ACCURACY = 2_000

JOIN_SKETCH_WIDTH = 1 << 16

# An estimate is used only if its error tolerance covers this many standard deviations.
_DEVIATIONS = 8


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute exact row, null and blank counts and approximate distinct counts in one pass."""

    def build_profile(name: str, data_type: str) -> Column:
        value = F.col(name)
        # Hash first to support every data type and count empty strings, which the sketch skips.
        hashed = F.when(value.isNotNull(), F.xxhash64(value))
        sketch = F.hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
        is_blank = strip(value) == "" if data_type == "string" else F.lit(False)
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(value.isNull()).alias("null_rows"),
            F.count_if(is_blank).alias("blank_rows"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles = F.array(
        *(build_profile(name, data_type) for name, data_type in rows.dtypes)
    )
    return rows.agg(profiles.alias("profiles")).select(F.inline("profiles"))


def group_quantiles(
    rows: DataFrame, key: str, value_col: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the group `size` and an observed value near the percentile, per `key` and `pct`."""
    value_type = rows.schema[value_col].dataType
    values = rows.dropna(subset=[value_col]).select(key, value_col)
    as_double = F.col(value_col).cast("double")
    estimates = F.percentile_approx(
        as_double, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )
    summary = values.groupBy(key).agg(
        F.count("*").alias("size"), estimates.alias("mark")
    )
    by_percentile = F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "mark")
    quantiles = materialize(
        summary.select(key, "size", F.inline(by_percentile)), "quantiles"
    )

    # The sketch stores doubles, which lose precision beyond 15 digits. Look up those source values.
    is_lossy = F.abs("mark") >= 10.0 ** (15 - getattr(value_type, "scale", 0))
    result = quantiles.filter(~is_lossy).withColumn(
        value_col, F.col("mark").cast(value_type)
    )
    if not quantiles.filter(is_lossy).isEmpty():
        candidates = values.withColumn("mark", as_double).filter(is_lossy)
        matched = lookup(
            candidates, quantiles, [key, "mark"], "inner", match_nulls=True
        )
        result = union_by_name(
            [
                result,
                matched.groupBy(key, "size", "pct").agg(
                    F.min(value_col).alias(value_col)
                ),
            ]
        )
    return result.select(key, "pct", "size", value_col)


def hot_keys(rows: DataFrame, key: str, share: float) -> DataFrame:
    """Return the non-null keys in at least `share` of the `keyed_rows`, with their `rows` count.

    The first pass finds a bounded set of candidates, and the second counts only those.
    """
    non_null_keys = rows.select(key).dropna()
    candidates = find_frequent_values(non_null_keys, F.col(key), share / 2)
    counts = non_null_keys.groupBy(
        F.when(F.col(key).isin(candidates), F.col(key)).alias(key)
    ).count()
    key_counts = F.collect_list(F.struct(key, F.col("count").alias("rows")))
    return (
        counts.agg(key_counts.alias("tallies"), F.sum("count").alias("keyed_rows"))
        .select(F.inline("tallies"), "keyed_rows")
        .filter(F.col(key).isNotNull() & (F.col("rows") / F.col("keyed_rows") >= share))
    )


def estimate_join_size(
    left: DataFrame, right: DataFrame, key: str, tolerance: float = 0.1
) -> int:
    """Estimate the row count of an inner join on non-null keys, within the relative `tolerance`.

    Hot keys are counted exactly. Other keys are hashed with a random sign into a fixed number of
    buckets, whose inner product is an unbiased estimate (a skimmed sketch: Ganguly, Garofalakis
    and Rastogi, 2004). The buckets also give the estimate's variance. If it is too large, fall
    back to exact per-key counts.
    """
    sides = [df.select(key).dropna() for df in (left, right)]
    frequent_keys = run_concurrently(
        left.sparkSession,
        *(lambda df=df: find_frequent_values(df, F.col(key), 0.01) for df in sides),
    )
    is_hot = F.col(key).isin([*frequent_keys[0], *frequent_keys[1]])
    key_hash = F.xxhash64(key)
    sign = F.when(is_hot | (key_hash >= 0), 1).otherwise(-1)
    buckets = (
        union_by_name(
            df.withColumn("side", F.lit(side)) for side, df in enumerate(sides)
        )
        .groupBy(
            F.when(is_hot, F.col(key)).alias("hot_key"),
            F.when(~is_hot, F.pmod(key_hash, F.lit(JOIN_SKETCH_WIDTH))).alias("cell"),
        )
        .agg(
            *(
                total(F.when(F.col("side") == s, sign), "double").alias("ab"[s])
                for s in (0, 1)
            )
        )
    )
    a = F.col("a")
    b = F.col("b")
    is_sketched = F.col("cell").isNotNull()
    estimate, left_squares, right_squares = buckets.agg(
        total(a * b, "double"),
        *(total(F.when(is_sketched, n * n), "double") for n in (a, b)),
    ).first()
    stddev = math.sqrt(2 * left_squares * right_squares / JOIN_SKETCH_WIDTH)
    if _DEVIATIONS * stddev <= tolerance * estimate:
        return int(estimate)
    pair_count = F.col("left_rows") * F.col("right_rows")
    return rows_per_key(*sides, key).agg(total(pair_count, "bigint")).first()[0]
