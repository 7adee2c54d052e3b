"""Jobs that parse the cost export into typed columns and quarantine unparseable rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.functions.numbers import total
from plumbledger.operators.coercion import (
    CLEAN_COLUMNS,
    QUARANTINE_COLUMNS,
    coerce_entries,
    with_amount,
    with_line_total,
    with_quarantine_reason,
)
from plumbledger.operators.frames import union_with_source, observe_split_metrics
from plumbledger.operators.joins import Totals
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release, publish_table
from plumbledger.sources.tables import read_table

CLEAN = "clean_cost_entries"
QUARANTINE = "quarantine"

# Remaining columns of each quarantined entry, needed to move it to the clean table once corrected.
QUARANTINED_LINES = f"{QUARANTINE}.lines"
LINE_COLUMNS = tuple(name for name in CLEAN_COLUMNS if name != "amount")


class IntakeMetrics(NamedTuple):
    """Row counts and control totals from parsing an export, which later stages must preserve."""

    rows_in: int
    clean: Totals
    quarantined: int
    inspected: Row | None = None


def money_parse(spark: SparkSession, source: str) -> DataFrame:
    """Return each entry's parsed amount, or the reason it could not be parsed."""
    parsed_df = with_quarantine_reason(
        with_amount(read_table(spark, source, "cost_entries"))
    )
    return parsed_df.select("entry_id", "amount", "reason")


def stage_typed(
    release: Release,
    entries: DataFrame,
    table_name: str = CLEAN,
    columns: tuple[str, ...] = CLEAN_COLUMNS,
    enrich: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> IntakeMetrics:
    """Write parseable entries to `table_name` and the rest to the quarantine table.

    Each amount is parsed once. Input metrics are collected in the same pass, before `enrich` adds
    any remaining `columns`.
    """
    return stage_typed_splits(release, [entries], table_name, columns, [enrich])


def stage_typed_splits(
    release: Release,
    splits: Sequence[DataFrame],
    table_name: str,
    columns: tuple[str, ...],
    enrichments: Sequence[Callable[[DataFrame], DataFrame]],
    metrics_fn: Callable[[DataFrame], Row] | None = None,
) -> IntakeMetrics:
    """Stage entries like `stage_typed`, with a separate enrichment and pass for each split.

    `metrics_fn` computes custom metrics on the written table, which are returned as `inspected`.
    They must include the row count as `rows`, to avoid scanning the table again to count it.
    """
    metric_exprs = {"readable": F.count("amount"), "sum": total("amount")}
    parsed_splits, get_observed_metrics = observe_split_metrics(
        [*map(with_amount, splits)], **metric_exprs
    )
    is_clean = F.col("amount").isNotNull()

    def prepare_split(
        split: DataFrame, enrich: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        df = with_quarantine_reason(with_line_total(enrich(split)))
        if "amount_raw" not in columns:
            df = df.withColumn("amount_raw", F.when(~is_clean, F.col("amount_raw")))
        return df.select(*dict.fromkeys(columns + QUARANTINE_COLUMNS))

    quarantine_tables = {QUARANTINE: QUARANTINE_COLUMNS}
    if (table_name, columns) == (CLEAN, CLEAN_COLUMNS):
        quarantine_tables[QUARANTINED_LINES] = LINE_COLUMNS
    release.split(
        [*map(prepare_split, parsed_splits, enrichments)],
        is_clean,
        {table_name: columns},
        quarantine_tables,
    )

    custom_metrics = metrics_fn(release.read(table_name)) if metrics_fn else None
    tables_to_count = (QUARANTINE,) if metrics_fn else (table_name, QUARANTINE)
    staged_df = union_with_source(
        "table", {table: release.read(table) for table in tables_to_count}
    )
    rows_out, quarantined_count = staged_df.agg(
        F.count("*"), F.count_if(F.col("table") != table_name)
    ).first()
    rows_out += custom_metrics.rows if metrics_fn else 0
    observed = get_observed_metrics(rows_out)
    require_checks(
        "cost typing",
        {
            "every row accounted for": observed["readable"] + quarantined_count
            == observed["rows"],
            "every readable row written": rows_out - quarantined_count
            == observed["readable"],
        },
    )
    return IntakeMetrics(
        observed["rows"],
        Totals(observed["readable"], observed["sum"]),
        quarantined_count,
        custom_metrics,
    )


def stage_costs(release: Release, entries: DataFrame, append: bool = False) -> None:
    """Stage the clean and quarantine tables and reconcile their row counts with the input."""
    if append and CLEAN in release:
        require_typed_costs(release)
        batch = Release(release.spark)
        metrics = stage_typed(batch, entries)
        tables = (CLEAN, QUARANTINE, QUARANTINED_LINES)
        run_concurrently(
            release.spark,
            *(partial(release.append, table, batch.read(table)) for table in tables),
        )
    else:
        metrics = stage_typed(release, entries)
    release.note(
        rows_in=metrics.rows_in,
        clean_rows=metrics.clean.rows,
        quarantined_rows=metrics.quarantined,
        amount_total=metrics.clean.amount,
    )


def require_typed_costs(release: Release) -> None:
    """Raise unless the stored tables were written by `stage_costs`.

    Ledger tables are rejected because their rows also require a vendor.
    """
    require_checks(
        "the stored costs", {"published by cost typing": QUARANTINED_LINES in release}
    )


def publish_costs(release: Release, entries: DataFrame) -> None:
    """Publish the clean and quarantined cost entries."""
    stage_costs(release, entries)
    release.publish()


def cost_entries_clean(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the clean and quarantined cost entries and return the clean table."""
    release = Release(spark, output)
    publish_costs(release, read_table(spark, source, "cost_entries"))
    return release.read(CLEAN)


def cost_quarantine(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish unparseable entries as CSV so they can be sent back to the source system."""
    quarantine_df = coerce_entries(read_table(spark, source, "cost_entries")).quarantine
    return publish_table(quarantine_df, output, QUARANTINE, "csv")
