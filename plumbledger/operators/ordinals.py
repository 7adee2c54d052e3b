"""Consecutive row numbers without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbledger.sources.workspace import materialize

# `monotonically_increasing_id` stores the row's offset within its partition in these low bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add `output_col`, numbering rows from `start` by `order_by`, which must have no ties.

    Rows are numbered within each range partition. Only the partition sizes are collected to the
    driver, to offset each partition by the number of preceding rows.
    """
    indexed_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK),
            }
        ),
        output_col,
    )
    partition_sizes = dict(indexed_df.groupBy("_range").count().collect())
    offsets = [start]
    for partition_id in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(partition_id, 0))
    offset = F.get(F.expr(f"array({', '.join(f'{n}L' for n in offsets)})"), "_range")
    return indexed_df.withColumn(output_col, offset + F.col("_place")).drop(
        "_range", "_place"
    )
