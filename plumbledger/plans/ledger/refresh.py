"""Run all cleaning jobs in dependency order and publish them under a single manifest."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.errors import DataQualityError
from plumbledger.operators.entities import resolve_entities, review_queue
from plumbledger.operators.frames import union_with_source, summary_table
from plumbledger.plans.billing.views import CONTRACT_VIEW, stage_contract_view
from plumbledger.plans.costs.cleaning import CLEAN, QUARANTINE
from plumbledger.plans.labour.cleaning import LABOUR, stage_labour
from plumbledger.plans.ledger.checks import ledger_figures
from plumbledger.plans.ledger.publish import stage_ledger, verify_ledger
from plumbledger.plans.vendors.resolution import (
    REVIEW_QUEUE,
    VENDOR_RECORDS,
    stage_vendor_records,
)
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_tables

log = logging.getLogger(__name__)

MANIFEST = "manifest"

# Maps each output to the boolean column, if any, that flags rows needing attention.
OUTPUT_FLAGS = {
    LABOUR: "is_estimated",
    VENDOR_RECORDS: "brn_inferred",
    REVIEW_QUEUE: None,
    CLEAN: "unmatched",
    QUARANTINE: None,
    CONTRACT_VIEW: "unmatched",
}


def full_refresh(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Publish the outputs of all jobs that pass their data quality checks and return the manifest.

    A failed job's outputs and their downstream outputs are not published, so readers still see
    the previous version. All other outputs are published regardless. If `strict` is set, the
    failure is raised after publishing.
    """
    release = Release(spark, output)
    errors_by_output: dict[str, str] = {}

    @contextmanager
    def withdraw_on_failure(*outputs: str) -> Iterator[None]:
        try:
            yield
        except DataQualityError as error:
            log.error("not publishing %s: %s", ", ".join(outputs), error)
            release.withdraw(*outputs)
            errors_by_output.update(dict.fromkeys(outputs, str(error)))

    @withdraw_on_failure(LABOUR)
    def refresh_labour() -> None:
        stage_labour(release, *read_tables(spark, source, "daily_progress", "holidays"))

    @withdraw_on_failure(CONTRACT_VIEW)
    def refresh_contracts() -> None:
        stage_contract_view(
            release, *read_tables(spark, source, "contracts", "vendor_history")
        )

    @withdraw_on_failure(VENDOR_RECORDS, REVIEW_QUEUE, CLEAN, QUARANTINE)
    def refresh_vendors_and_ledger() -> None:
        registry, entries = read_tables(
            spark, source, "vendor_registry", "cost_entries"
        )
        resolution = resolve_entities(registry)

        @withdraw_on_failure(CLEAN, QUARANTINE)
        def refresh_ledger() -> None:
            ingest_stats = stage_ledger(release, entries, resolution)
            verify_ledger(ledger_figures(release.read(CLEAN)), ingest_stats)

        run_concurrently(
            spark,
            lambda: stage_vendor_records(release, registry, resolution),
            lambda: release.write(REVIEW_QUEUE, review_queue(resolution.entities)),
            refresh_ledger,
        )

    run_concurrently(
        spark, refresh_labour, refresh_contracts, refresh_vendors_and_ledger
    )
    manifest_entries = {
        name: _build_manifest_entry(release, name, name not in errors_by_output)
        for name in OUTPUT_FLAGS
    }
    manifest = release.write(
        MANIFEST, union_with_source("output_name", manifest_entries)
    )
    release.note(refused=errors_by_output)
    release.publish()
    if strict and errors_by_output:
        raise DataQualityError("; ".join(sorted(set(errors_by_output.values()))))
    return manifest


def _build_manifest_entry(release: Release, name: str, published: bool) -> DataFrame:
    if not published:
        schema = "published boolean, row_count bigint, flagged_rows bigint"
        return summary_table(release.spark, [(False, None, None)], schema)
    flag_column = OUTPUT_FLAGS[name]
    return release.read(name).agg(
        F.lit(True).alias("published"),
        F.count("*").alias("row_count"),
        (F.count_if(flag_column) if flag_column else F.lit(None).cast("bigint")).alias(
            "flagged_rows"
        ),
    )
