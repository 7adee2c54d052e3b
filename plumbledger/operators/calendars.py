"""Gap filling for daily time series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_calendar(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Return one row per date from each key's first to last date, flagging gaps as `is_absent`.

    `df` must have at most one row per key and non-null date, so the date range bounds the window
    size. Each row is exploded to cover the missing dates before the next row. The other columns
    are null in the generated rows.
    """
    value_cols = [name for name in df.columns if name not in (key, date_col)]
    next_date = F.lead(date_col).over(Window.partitionBy(key).orderBy(date_col))
    gaps_df = df.withColumn(
        "_gap", F.coalesce(F.datediff(next_date, date_col) - 1, F.lit(0))
    )
    is_absent = F.col("_offset") > 0
    # Explode one year at a time so that a mistyped far-future date cannot create a huge array.
    years_df = gaps_df.withColumn(
        "_offset", F.explode(F.expr("sequence(0, _gap, 366)"))
    )
    offsets = F.expr("sequence(_offset, least(_offset + 365, _gap))")
    return years_df.withColumn("_offset", F.explode(offsets)).select(
        key,
        F.date_add(date_col, "_offset").alias(date_col),
        *(F.when(~is_absent, F.col(name)).alias(name) for name in value_cols),
        is_absent.alias("is_absent"),
    )
