"""Read and write CSV files with a header row, preserving string values exactly."""

from __future__ import annotations

import csv
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plumbledger.errors import DataQualityError
from plumbledger.operators.ordinals import with_row_number

# RFC 4180: quotes are escaped by doubling, backslashes are literal, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "mode": "FAILFAST",
    "enforceSchema": False,
    "enableDateTimeParsingFallback": False,
}
_WRITE_OPTIONS = {**_DIALECT, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV with a header per partition to a new directory. Nulls become empty fields."""
    df.write.options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files that match `schema` exactly, failing on a malformed row or header mismatch.

    Empty fields are read as null because CSV does not distinguish nulls from empty strings.
    """
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)


def read_csv_by_header(
    spark: SparkSession,
    path: str,
    schema: StructType,
    defaults: Mapping[str, Column],
    row_number_offsets: Mapping[str, int],
) -> DataFrame:
    """Like `read_csv`, but match columns by name in any order and ignore extra columns.

    Columns in `defaults` and `row_number_offsets` are optional. When missing, they are filled with
    the default, or with row numbers that continue from the offset in file name and line order.
    """
    first_line = spark.read.text(path).first()
    header = next(csv.reader([first_line.value])) if first_line else schema.names
    missing = [name for name in schema.names if name not in header]
    missing_required = [
        name
        for name in missing
        if name not in defaults and name not in row_number_offsets
    ]
    if missing_required:
        raise DataQualityError(
            f"{path} lacks the columns {', '.join(missing_required)}"
        )
    file_fields = [
        schema[n] if n in schema.names else StructField(n, StringType()) for n in header
    ]
    df = read_csv(spark, path, StructType(file_fields))
    for name in row_number_offsets.keys() & missing:
        # Each file is read by a single task, so this id follows line order within a file.
        position = F.struct("_metadata.file_path", F.monotonically_increasing_id())
        df = with_row_number(
            df.withColumn("_line", position), ["_line"], name, row_number_offsets[name]
        )
    default_cols = {
        name: defaults[name].cast(schema[name].dataType)
        for name in defaults.keys() & missing
    }
    return df.withColumns(default_cols).select(*schema.names)
