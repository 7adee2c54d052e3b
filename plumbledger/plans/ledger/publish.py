"""Publish the cost ledger (typed entries with resolved vendors) and its quarantined rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.functions.numbers import total
from plumbledger.functions.text import null_to_empty
from plumbledger.operators.entities import (
    EntityResolution,
    resolve_entities,
    review_queue,
)
from plumbledger.operators.frames import combine_summaries, summary_table
from plumbledger.operators.joins import attach, require_unique
from plumbledger.operators.keys import count_ids
from plumbledger.operators.skew import plan_broadcast_slices, hint_shuffle_hash
from plumbledger.plans.costs.cleaning import CLEAN, IntakeMetrics, stage_typed_splits
from plumbledger.plans.ledger.checks import run_ledger_checks, ledger_figures
from plumbledger.plans.vendors.resolution import REVIEW_QUEUE
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_tables

log = logging.getLogger(__name__)

STAGE_LOG = "stage_log"
ATTACH_STAGE = "4 attach vendor"
LEDGER_COLUMNS = (
    "entry_id",
    "contract_id",
    "qty",
    "unit_price_raw",
    "amount_raw",
    "amount",
    "unit_price",
    "line_total",
    "entity_id",
    "vendor_name",
    "unmatched",
)


class StageMetrics(NamedTuple):
    """Row count metrics for one pipeline stage, measured on its written output."""

    stage: str
    rows_in: int
    rows_out: int
    quarantined: int = 0
    entities: int | None = None
    pairs_queued: int | None = None
    unmatched_rows: int | None = None


def stage_ledger(
    release: Release,
    entries: DataFrame,
    resolution: EntityResolution,
    inspect: Callable[[DataFrame], Row] | None = None,
) -> IntakeMetrics:
    """Stage parseable entries as typed rows joined to their vendor, and quarantine the rest.

    The cost export has no vendor key, so the join key is derived from `contract_id` modulo the
    entity count.

    The entries are much larger than the vendor dimension, so the dimension is broadcast in one
    size-limited slice per pass. A shuffle join is used only if that would take too many passes.

    `inspect` is passed through to `stage_typed_splits`.
    """
    dimension = resolution.entities.select("entity_id", "vendor_name")
    name_bytes = total(F.octet_length("vendor_name"), "bigint")
    dim_stats = count_ids(dimension, "entity_id", name_bytes=name_bytes).first()
    if dim_stats.surplus:
        require_unique(dimension, "entity_id")
    keyed_entries = entries.withColumns(
        {
            "entity_id": F.pmod(
                "contract_id", F.lit(dim_stats.rows or None).cast("bigint")
            )
            + 1,
            "unit_price_raw": null_to_empty("unit_price_raw"),
        }
    )
    num_slices = plan_broadcast_slices(
        release.spark, dim_stats.rows, dim_stats.name_bytes
    )
    if num_slices is None:
        dimension = hint_shuffle_hash(dimension, dim_stats.rows, dim_stats.name_bytes)

    def split_by_key(df: DataFrame) -> list[DataFrame]:
        if num_slices in (None, 1):
            return [df]
        return [
            df.filter(f"pmod(coalesce(entity_id, 0), {num_slices}) = {i}")
            for i in range(num_slices)
        ]

    def join_vendor(vendors: DataFrame, df: DataFrame) -> DataFrame:
        return attach(
            df,
            vendors,
            "entity_id",
            row_id="entry_id",
            keys_from=keyed_entries,
            is_small=bool(num_slices),
        )

    enrichments = [partial(join_vendor, vendors) for vendors in split_by_key(dimension)]
    return stage_typed_splits(
        release,
        split_by_key(keyed_entries),
        CLEAN,
        LEDGER_COLUMNS,
        enrichments,
        inspect,
    )


def verify_ledger(metrics: Row, intake: IntakeMetrics, tolerance: float = 0) -> None:
    """Validate the ledger against the clean intake totals; raise an error listing any failures."""
    require_checks(
        "the cost ledger", run_ledger_checks(metrics, intake.clean, tolerance)
    )


def publish_ledger(
    release: Release,
    entries: DataFrame,
    registry: DataFrame,
    on_stage: Callable[[StageMetrics], None] = log.info,
    tolerance: float = 0,
) -> None:
    """Publish ledger, quarantine, review queue and stage log together, or raise and publish none.

    `on_stage` is called with each stage's metrics before the job proceeds to validation or
    publishing, and can abort the job by raising. The total amount may differ by up to `tolerance`.
    """
    spark = release.spark
    resolution = resolve_entities(registry)

    def write_ledger() -> IntakeMetrics:
        return stage_ledger(release, entries, resolution, inspect=ledger_figures)

    def write_review_queue() -> Row:
        pairs = release.write(REVIEW_QUEUE, review_queue(resolution.entities))
        row_count = F.count("*")
        total_records = total("records", "bigint")
        return combine_summaries(
            registry.agg(row_count.alias("registered")),
            resolution.entities.agg(
                total_records.alias("records"), row_count.alias("entities")
            ),
            pairs.agg(row_count.alias("pairs")),
        ).first()

    intake, counts = run_concurrently(spark, write_ledger, write_review_queue)
    metrics = intake.inspected
    stages = [
        StageMetrics(
            "1 coerce types", intake.rows_in, intake.clean.rows, intake.quarantined
        ),
        StageMetrics(
            "2 resolve entities",
            counts.registered,
            counts.records,
            entities=counts.entities,
            pairs_queued=counts.pairs,
        ),
        StageMetrics("3 build dimension", counts.records, counts.entities),
        StageMetrics(
            ATTACH_STAGE,
            intake.clean.rows,
            metrics.rows,
            unmatched_rows=metrics.unmatched,
        ),
    ]
    for stage in stages:
        on_stage(stage)

    verify_ledger(metrics, intake, tolerance)
    stages.append(StageMetrics("5 verify contract", metrics.rows, metrics.rows))
    on_stage(stages[-1])
    schema = ", ".join(
        ["stage string", *(f"{name} bigint" for name in StageMetrics._fields[1:])]
    )
    release.write(STAGE_LOG, summary_table(spark, stages, schema).coalesce(1))
    release.publish()


def cost_ledger_publish(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse costs, resolve and join vendors, then validate, publish and return the ledger."""
    return _published(spark, source, output).read(CLEAN)


def cost_ledger_stage_log(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the ledger and return the input and output row counts for each of its five stages."""
    return _published(spark, source, output).read(STAGE_LOG)


def _published(spark: SparkSession, source: str, output: str | None) -> Release:
    release = Release(spark, output)
    publish_ledger(
        release, *read_tables(spark, source, "cost_entries", "vendor_registry")
    )
    return release
