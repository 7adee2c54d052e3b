"""Load exports by name from a directory of Parquet tables or CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.sources import filesystem
from plumbledger.sources.csv_files import read_csv_by_header
from plumbledger.sources.releases import Release
from plumbledger.sources.schemas import LOAD_ORDER_COLUMN, OPTIONAL_COLUMNS, SCHEMAS

LINES_PER_DELIVERY = 1 << 40


def read_table(
    spark: SparkSession, source: str, name: str, delivery: int = 0
) -> DataFrame:
    """Read `<source>/<name>.parquet`, falling back to `<source>/<name>.csv` (file or directory).

    If neither exists, read the table from the release published at `source`.

    If a CSV lacks its load-order column, rows are numbered by `delivery`, file name and line.
    """
    base_path = f"{source}/{name}"
    if filesystem.exists(spark, f"{base_path}.parquet"):
        return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}.parquet")
    if filesystem.exists(spark, f"{base_path}.csv"):
        defaults = dict.fromkeys(OPTIONAL_COLUMNS, F.lit(None))
        row_number_offsets = {LOAD_ORDER_COLUMN: delivery * LINES_PER_DELIVERY}
        return read_csv_by_header(
            spark, f"{base_path}.csv", SCHEMAS[name], defaults, row_number_offsets
        )
    release = Release(spark, source)
    if name in release:
        return release.read(name).select(*SCHEMAS[name].names)
    raise FileNotFoundError(f"neither {base_path}.parquet nor {base_path}.csv exists")


def read_tables(
    spark: SparkSession, source: str, *names: str, delivery: int = 0
) -> list[DataFrame]:
    """Read multiple exports from the same directory using `read_table`."""
    return [read_table(spark, source, name, delivery) for name in names]
