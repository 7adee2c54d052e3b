"""Lookup joins that handle key skew by broadcasting or salting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keys in more than this share of the rows are salted; there can be at most 1 / HOT_KEY_SHARE.
HOT_KEY_SHARE = 0.002

# Enough salts to limit each task to HOT_KEY_SHARE of the rows, even if all rows share one key.
MAX_SALTS = 500

# Salts are hash-partitioned, so an even distribution needs many salts per partition.
SALTS_PER_PARTITION = 32

# Approximate memory per slice and maximum number of passes when broadcasting a table in slices.
SLICE_BYTES = 64 << 20
MAX_SLICES = 8
_BYTES_PER_BROADCAST_ROW = 64


def find_frequent_values(rows: DataFrame, column: Column, share: float) -> list:
    """Return at most `1 / share` values, including all that occur in over `share` of the rows."""
    frequent_items = rows.select(column.alias("value")).stat.freqItems(["value"], share)
    return frequent_items.first()[0]


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    row_id: str | None = None,
    match_nulls: bool = False,
    keys_from: DataFrame | None = None,
    is_small: bool = False,
) -> DataFrame:
    """Join `rows` to a lookup `table` with few rows per key, keeping the columns of `rows` first.

    A table within the session's broadcast threshold is broadcast, which avoids shuffling `rows`.
    Otherwise, one pass finds the hot keys of `rows`. Those keys are salted across many tasks, and
    only their table rows are replicated. If given, `keys_from` is scanned for hot keys instead:
    it should have roughly the same keys as `rows` and be cheaper to compute.

    The salt comes from the `row_id` column or, if none is given, from the input partition id,
    which keeps the existing distribution. Both are deterministic across task retries.

    Set `is_small` to force a broadcast when the caller has already bounded the table's size.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if is_small or is_broadcastable(table):
        table = F.broadcast(table)
    else:
        rows, table = _salt_hot_keys(rows, table, keys, keys_from or rows, row_id)
        keys.append("_salt")
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(alias))
            if match_nulls
            else F.col(key) == F.col(alias)
        )
        for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        "_salt", *key_aliases.values()
    )


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = _broadcast_threshold(table.sparkSession)
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def plan_broadcast_slices(
    spark: SparkSession, rows: int, text_bytes: int
) -> int | None:
    """Return the number of bounded slices needed to broadcast a narrow table sequentially.

    Return None if broadcasts are disabled or that many passes would cost more than a shuffle.
    """
    num_slices = _estimate_slice_count(rows, text_bytes)
    return (
        num_slices
        if num_slices <= MAX_SLICES and _broadcast_threshold(spark) > 0
        else None
    )


def hint_shuffle_hash(table: DataFrame, rows: int, text_bytes: int) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table if each task would get at most one slice.

    The other side is then streamed, avoiding the sort and spill of a sort-merge join.
    """
    num_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        table.hint("shuffle_hash")
        if _estimate_slice_count(rows, text_bytes) <= num_partitions
        else table
    )


def _estimate_slice_count(rows: int, text_bytes: int) -> int:
    return max(
        1, math.ceil((rows * _BYTES_PER_BROADCAST_ROW + text_bytes) / SLICE_BYTES)
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    keys: list[str],
    keys_from: DataFrame,
    row_id: str | None,
) -> tuple[DataFrame, DataFrame]:
    types = dict(rows.dtypes)
    key_hash = "xxhash64({})".format(
        ", ".join(f"try_cast(`{k}` AS {types[k]})" for k in keys)
    )
    hot_hashes = find_frequent_values(keys_from, F.expr(key_hash), HOT_KEY_SHARE)
    is_hot = (
        F.expr(f"{key_hash} IN ({', '.join(f'{h}L' for h in hot_hashes)})")
        if hot_hashes
        else F.lit(False)
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = min(SALTS_PER_PARTITION * num_partitions, MAX_SALTS)
    salt_source = F.hash(row_id) if row_id else F.spark_partition_id()
    return (
        rows.withColumn(
            "_salt", F.when(is_hot, F.pmod(salt_source, F.lit(num_salts))).otherwise(0)
        ),
        table.withColumn(
            "_salt",
            F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
        ),
    )
