"""Check on real data and storage that the ledger job recovers from an interrupted run."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.functions.numbers import total
from plumbledger.operators.frames import union_with_source, summary_table
from plumbledger.operators.keys import count_ids
from plumbledger.plans.costs.cleaning import CLEAN, QUARANTINE
from plumbledger.plans.ledger.publish import ATTACH_STAGE, StageMetrics, publish_ledger
from plumbledger.plans.vendors.resolution import REVIEW_QUEUE
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_tables
from plumbledger.sources.workspace import new_scratch_path

_OUTPUTS = (CLEAN, QUARANTINE, REVIEW_QUEUE)


class _SimulatedFailure(Exception):
    """Aborts the first attempt after all files are written but before any are verified."""


def cost_ledger_restart(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Interrupt, restart and rerun the ledger job, summarizing published outputs after each run."""
    output_path = output or new_scratch_path(spark, "restart")
    inputs = read_tables(spark, source, "cost_entries", "vendor_registry")

    def fail_after_attach_stage(metrics: StageMetrics) -> None:
        if metrics.stage == ATTACH_STAGE:
            raise _SimulatedFailure

    with suppress(_SimulatedFailure):
        publish_ledger(
            Release(spark, output_path), *inputs, on_stage=fail_after_attach_stage
        )
    summaries = {"stopped": _summarize_published_outputs(Release(spark, output_path))}
    for attempt in ("restarted", "repeated"):
        publish_ledger(Release(spark, output_path), *inputs)
        summaries[attempt] = _summarize_published_outputs(Release(spark, output_path))
    return union_with_source("attempt", summaries)


def _summarize_published_outputs(release: Release) -> DataFrame:
    def summarize_output(name: str) -> DataFrame:
        if name not in release:
            return summary_table(release.spark, [[False]], "published boolean")
        if name == REVIEW_QUEUE:
            return release.read(name).agg(
                F.lit(True).alias("published"),
                F.count("*").alias("row_count"),
                F.count_distinct("entity_a", "entity_b").alias("distinct_keys"),
            )
        extra_aggs = {"amount_total": total("amount")} if name == CLEAN else {}
        id_counts = count_ids(
            release.read(name), "entry_id", keyed=F.count("entry_id"), **extra_aggs
        )
        distinct_keys_expr = "rows - surplus - int(keyed < rows) AS distinct_keys"
        return id_counts.selectExpr(
            "true AS published", "rows AS row_count", distinct_keys_expr, *extra_aggs
        )

    return union_with_source(
        "output_name", {name: summarize_output(name) for name in _OUTPUTS}
    )
