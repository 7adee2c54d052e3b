"""Helpers for building small exports from inline test rows."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from plumbledger.operators.frames import summary_table
from plumbledger.sources.schemas import SCHEMAS


def make_arrow_table(name: str, rows) -> pa.Table:
    """Build an Arrow table from tuples in schema order; omitted trailing columns are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def export(spark, name: str, rows):
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def write_exports(folder: Path, **tables) -> str:
    """Write every export to `folder` as Parquet; tables not provided are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(source: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{source}/{name}.parquet").to_pylist()
    ]


def evaluate_expression(spark, expression, values, data_type: str = "string") -> list:
    """Apply `expression` to a column of `values` and return the results in input order."""
    df = summary_table(spark, enumerate(values), f"place int, value {data_type}")
    return [
        row[1] for row in sorted(df.select("place", expression(df.value)).collect())
    ]
