"""General-purpose DataFrame helpers."""

from __future__ import annotations

import decimal
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_source(source_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by column name, prepending `source_col` to identify each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row, in a single query."""
    df = union_by_name(summaries)
    return df.agg(*(F.max(name).alias(name) for name in df.columns))


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without letting the optimizer inline it into downstream filters.

    The optimizer copies a plain column's expression into every filter that references it. It does
    not inline through a generator, so exploding a one-element array evaluates it only once.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def observe_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[int], dict]]:
    """Collect aggregate `metrics` and a `rows` count during a single action on `df`.

    Returns the observed DataFrame and a function that takes the action's output row count and
    returns the metrics. If the counts differ, rows were lost or a retried task double-counted, so
    the metrics are recomputed.
    """
    [observed_df], get_metrics = observe_split_metrics([df], **metrics)
    return observed_df, get_metrics


def observe_split_metrics(
    splits: Sequence[DataFrame], **metrics: Column
) -> tuple[list[DataFrame], Callable[[int], dict]]:
    """Like `observe_metrics`, but sum additive metrics across splits, with one action each."""
    agg_exprs = [
        metric.alias(name) for name, metric in {"rows": F.count("*"), **metrics}.items()
    ]
    observations = [Observation() for _ in splits]

    def get_metrics(output_count: int) -> dict:
        if (
            output_count
            and sum(obs.get["rows"] for obs in observations) == output_count
        ):
            first, *rest = (obs.get for obs in observations)
            with decimal.localcontext(prec=decimal.MAX_PREC):
                return {
                    name: sum((obs[name] for obs in rest), first[name])
                    for name in first
                }
        return union_by_name(splits).agg(*agg_exprs).first().asDict()

    return [
        df.observe(obs, *agg_exprs) for df, obs in zip(splits, observations)
    ], get_metrics


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by `order_by`, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*df.columns)


def changed_rows(df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no exact match in `stored_df`, using null-safe equality."""
    prefixed_df = stored_df.select(
        *(F.col(name).alias(f"_stored_{name}") for name in df.columns)
    )
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in df.columns
    ]
    return df.join(prefixed_df, join_conditions, "left_anti")


def summary_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side summary rows and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
