"""Ingest CSV exports into landing tables, preserving the source data for downstream jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from plumbledger.errors import require_checks
from plumbledger.functions.dates import month_start
from plumbledger.functions.numbers import nan_to_null
from plumbledger.operators.frames import combine_summaries
from plumbledger.operators.imputation import MEASURES
from plumbledger.operators.keys import count_ids
from plumbledger.sources.csv_files import read_csv
from plumbledger.sources.releases import Release
from plumbledger.sources.schemas import SCHEMAS

LANDED_COSTS = "cost_entries"
LANDED_PROGRESS = "daily_progress"


def land_cost_export(
    spark: SparkSession,
    files: str,
    output: str | None = None,
    exported_rows: int | None = None,
) -> DataFrame:
    """Ingest cost CSV files with their raw text unchanged and return the landing table.

    All columns are read as strings. Only IDs and the posting time are cast; an empty quantity,
    price or amount stays an empty string. `exported_rows` is the source's row count, if known.
    """
    schema = SCHEMAS["cost_entries"]
    raw = read_csv(
        spark, files, StructType([StructField(c, StringType()) for c in schema.names])
    )

    def cast_or_raise(field: StructField) -> Column:
        column = F.col(field.name)
        cast_error = F.raise_error(
            F.concat(F.lit(f"unreadable {field.name}: "), column)
        )
        value = F.when(
            column.isNotNull(), F.coalesce(column.try_cast(field.dataType), cast_error)
        )
        return value.alias(field.name)

    df = raw.select(*map(cast_or_raise, schema)).fillna("")
    df = df.withColumn("posted_month", month_start("posted_at"))
    return _upsert_landing_table(
        Release(spark, output), LANDED_COSTS, df, "entry_id", exported_rows
    )


def land_progress_export(
    spark: SparkSession,
    files: str,
    output: str | None = None,
    exported_rows: int | None = None,
) -> DataFrame:
    """Ingest site report CSV files as typed rows and return the landing table.

    An empty or NaN measure becomes null, never 0. A malformed record fails the job.
    """
    df = read_csv(spark, files, SCHEMAS["daily_progress"]).fillna("")
    df = df.withColumns({name: nan_to_null(name) for name in MEASURES})
    return _upsert_landing_table(
        Release(spark, output), LANDED_PROGRESS, df, "report_id", exported_rows
    )


def _upsert_landing_table(
    release: Release,
    table_name: str,
    df: DataFrame,
    key: str,
    exported_rows: int | None,
) -> DataFrame:
    """Upsert rows by `key`, then validate and publish. Reloading the same files is idempotent."""
    observation = Observation()
    landed = release.upsert(
        table_name, df.observe(observation, F.count("*").alias("rows")), [key]
    )
    metrics = combine_summaries(
        count_ids(landed, key), landed.agg(F.count(key).alias("keyed"))
    ).first()
    expected_rows = observation.get["rows"] if exported_rows is None else exported_rows
    require_checks(
        f"landing of {table_name}",
        {
            f"{key} present": metrics.keyed == metrics.rows,
            f"{key} unique": metrics.surplus == 0,
            "landed rows equal exported rows": metrics.rows == expected_rows,
        },
    )
    release.note(landed_rows=metrics.rows)
    release.publish()
    return release.read(table_name)
