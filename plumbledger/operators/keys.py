"""Join key profiling: duplicates, coverage and fan-out.

All checks aggregate to one row per key before the shuffle, so a hot key costs no more than any
other and no join ever fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.numbers import total
from plumbledger.operators.frames import combine_summaries, union_by_name
from plumbledger.operators.skew import lookup
from plumbledger.sources.workspace import materialize

MISSING_KEYS_SHOWN = 5


def find_duplicate_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Return duplicated key values with their `count`, treating null as a value."""
    return rows.groupBy(*key).count().filter(F.col("count") > 1)


def count_ids(
    rows: DataFrame, id_column: str, *by: str, **aggregates: Column
) -> DataFrame:
    """Return the row count (`rows`) and the number of extra rows with a duplicate id (`surplus`).

    Integer ids are packed into 64-bit bitmaps, so sequential ids need a fraction of the shuffle
    that grouping by id would. `aggregates` are additional counts or sums computed in the same pass.
    The result has one row, or one row per group if `by` is given.
    """
    bucket_counts = rows.groupBy(*by, F.shiftright(id_column, 6)).agg(
        F.count("*").alias("rows"),
        (F.count("*") - F.bit_count(_id_bitmap(id_column))).alias("surplus"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    metric_dtypes = bucket_counts.dtypes[len(by) + 1 :]
    return bucket_counts.groupBy(*by).agg(
        *(total(name, dtype).alias(name) for name, dtype in metric_dtypes)
    )


def common_ids(left: DataFrame, right: DataFrame, id_column: str) -> DataFrame:
    """Return the integer ids in both tables, including null, using bitmaps as in `count_ids`."""
    word_index = F.shiftright(F.col(id_column).cast("bigint"), 6).alias("word")
    bitmaps = (
        df.groupBy(word_index).agg(_id_bitmap(id_column).alias("bits"))
        for df in (left, right)
    )
    return (
        union_by_name(bitmaps)
        .groupBy("word")
        .agg(F.count("*").alias("sides"), F.bit_and("bits").alias("bits"))
        .filter("sides = 2 AND bits != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(bits, place) = 1")
        .select((F.shiftleft("word", 6) + F.col("place")).alias(id_column))
    )


def _id_bitmap(id_column: str) -> Column:
    return F.expr(f"bit_or(shiftleft(1L, int(coalesce(`{id_column}`, 0) & 63)))")


def key_cardinality(rows: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of the uniqueness, null and duplicate counts of `key`."""
    key_count = F.col("count")
    row_count = total(key_count, "bigint")
    duplicate_count = F.count_if(key_count > 1)
    return (
        rows.groupBy(key)
        .count()
        .agg(
            row_count.alias("row_count"),
            total(F.when(F.col(key).isNull(), key_count), "bigint").alias("null_rows"),
            F.count(key).alias("distinct_keys"),
            (row_count - F.count(key)).alias("extra_rows"),
            duplicate_count.alias("repeated_keys"),
            F.coalesce(F.max(key_count), F.lit(0)).alias("max_rows_per_key"),
            (duplicate_count == 0).alias("is_unique"),
        )
    )


def rows_per_key(
    left: DataFrame, right: DataFrame, key: str, measure: Column | None = None
) -> DataFrame:
    """Return `left_rows`, `right_rows` and the left `measure` sum for each `key` on either side."""
    measure_cols = [] if measure is None else [measure.alias("measure")]
    combined_df = union_by_name(
        [
            left.select(key, F.lit(True).alias("is_left"), *measure_cols),
            right.select(key, F.lit(False).alias("is_left")),
        ]
    )
    return combined_df.groupBy(key).agg(
        F.count_if("is_left").alias("left_rows"),
        F.count_if(~F.col("is_left")).alias("right_rows"),
        *(total("measure").alias("measure") for _ in measure_cols),
    )


def one_to_one_audit(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary of whether `key` is one-to-one and what an inner join would drop."""
    left_count = F.col("left_rows")
    right_count = F.col("right_rows")
    is_one_to_one = F.count_if((left_count > 1) | (right_count > 1)) == 0
    return rows_per_key(left, right, key).agg(
        F.count_if(left_count > 1).alias("left_repeated"),
        F.count_if(right_count > 1).alias("right_repeated"),
        is_one_to_one.alias("accepted"),
        F.when(is_one_to_one, F.count_if((left_count > 0) & (right_count > 0))).alias(
            "joined_rows"
        ),
        F.count_if(right_count == 0).alias("left_only"),
        F.count_if(left_count == 0).alias("right_only"),
    )


def summarise_missing(missing_keys: DataFrame, key: str) -> list[DataFrame]:
    """Return one-row DataFrames with the `missing_keys` count and the `smallest_missing` keys."""
    smallest_keys = missing_keys.select(key).orderBy(key).limit(MISSING_KEYS_SHOWN)
    return [
        missing_keys.agg(F.count("*").alias("missing_keys")),
        smallest_keys.agg(F.sort_array(F.collect_list(key)).alias("smallest_missing")),
    ]


def key_coverage(
    child: DataFrame,
    parent: DataFrame,
    key: str,
    measure: Column,
    row_id: str | None = None,
) -> DataFrame:
    """Return a one-row summary of the child rows and amount an inner join to `parent` would drop.

    `measure` is evaluated only on the orphaned rows.
    """
    orphan_keys = (
        rows_per_key(child, parent, key)
        .filter(F.col("right_rows") == 0)
        .select(key)
        .dropna()
    )
    missing_keys = materialize(orphan_keys, "missing_keys")
    return combine_summaries(
        child.agg(
            F.count("*").alias("child_rows"),
            F.count_if(F.isnull(key)).alias("null_key_rows"),
        ),
        *summarise_missing(missing_keys, key),
        lookup(child, missing_keys, key, "left_semi", row_id=row_id).agg(
            F.count("*").alias("rows_at_risk"), total(measure).alias("amount_at_risk")
        ),
    )
