"""Exact per-group medians without collecting a large group's values in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumbledger.operators.skew import lookup
from plumbledger.sources.workspace import materialize

# The quantile sketch has a rank error of at most 1 / ACCURACY of the group size.
ACCURACY = 10_000

# Quantiles far enough on either side of 0.5 to bound the median despite that error.
_MEDIAN_QUANTILE_BOUNDS = [0.5 - 4 / ACCURACY, 0.5 + 4 / ACCURACY]

# Up to this group size, error and margin stay below half a row: the bounds are the middle values.
_MAX_EXACT_GROUP_SIZE = ACCURACY // 10


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    row_id: str | None = None,
) -> DataFrame:
    """Return one row per group with `median_<column>` and `count_<column>`, ignoring nulls.

    Spark's `median` holds all distinct values of a group in one task's memory. This instead bounds
    the median with a mergeable quantile sketch of bounded size, which is exact for small groups.
    For large groups, a second pass counts the values outside the bounds and ranks only the roughly
    0.1% inside them. That pass distributes skewed groups by `row_id`, as in `lookup`.
    """
    id_cols = [*keys, row_id] if row_id else list(keys)
    values_df = df.select(*id_cols, *(F.col(name).cast("double") for name in columns))
    bounds = materialize(
        values_df.groupBy(*keys).agg(
            *(
                F.struct(
                    F.count(name).alias("size"),
                    F.percentile_approx(name, _MEDIAN_QUANTILE_BOUNDS, ACCURACY).alias(
                        "ends"
                    ),
                ).alias(name)
                for name in columns
            )
        ),
        "median_brackets",
    )
    measure_bounds = bounds.unpivot(
        list(keys), list(columns), "_measure", "_bracket"
    ).select(
        *keys,
        "_measure",
        F.col("_bracket.size").alias("_size"),
        F.col("_bracket.ends")[0].alias("_low"),
        F.col("_bracket.ends")[1].alias("_high"),
    )
    is_approximate = (F.col("_size") > _MAX_EXACT_GROUP_SIZE) & (
        F.col("_low") < F.col("_high")
    )
    if not measure_bounds.filter(is_approximate).isEmpty():
        long_df = values_df.unpivot(id_cols, list(columns), "_measure", "_value")
        exact_bounds = _find_middle_values(
            long_df, measure_bounds.filter(is_approximate), [*keys, "_measure"], row_id
        )
        bounds_struct = F.struct(
            F.col("_size").alias("size"), F.array("_low", "_high").alias("ends")
        )
        bounds = materialize(
            measure_bounds.filter(~is_approximate)
            .unionByName(exact_bounds)
            .groupBy(*keys)
            .agg(
                *(
                    F.max(F.when(F.col("_measure") == c, bounds_struct)).alias(c)
                    for c in columns
                )
            ),
            "median_brackets",
        )
    return bounds.select(
        *keys,
        *(
            ((F.col(c)["ends"][0] + F.col(c)["ends"][1]) / 2).alias(f"median_{c}")
            for c in columns
        ),
        *(F.col(c)["size"].alias(f"count_{c}") for c in columns),
    )


def _find_middle_values(
    long_df: DataFrame, bounds: DataFrame, keys: list[str], row_id: str | None
) -> DataFrame:
    """Narrow each group's bounds to its two middle values, which are equal for odd-sized groups."""
    value = F.col("_value")
    group_size = F.col("_size")
    row_count = F.col("_rows")
    side = (
        F.when(value < F.col("_low"), -1).when(value > F.col("_high"), 1).otherwise(0)
    )
    non_null_df = long_df.filter(value.isNotNull())
    cumulative_counts = (
        lookup(non_null_df, bounds, keys, "inner", row_id=row_id, match_nulls=True)
        .groupBy(
            *keys,
            "_size",
            side.alias("_side"),
            F.when(side == 0, value).alias("_value"),
        )
        .agg(F.count("*").alias("_rows"))
        .withColumn(
            "_last",
            F.sum(row_count).over(Window.partitionBy(*keys).orderBy("_side", "_value")),
        )
    )
    contains_middle = (2 * F.col("_last") >= group_size) & (
        2 * (F.col("_last") - row_count) <= group_size
    )
    middle_value = F.coalesce(
        value, F.raise_error("the sketch did not bracket the median")
    )
    return (
        cumulative_counts.filter(contains_middle)
        .groupBy(*keys, "_size")
        .agg(F.min(middle_value).alias("_low"), F.max(middle_value).alias("_high"))
    )
