"""Incremental labour table updates: late and resubmitted reports replace imputed values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.operators.frames import changed_rows
from plumbledger.operators.imputation import (
    MEASURES,
    PRESENT,
    SITE_DAY,
    clean_reports,
    has_missing_reason,
    get_latest_reports,
)
from plumbledger.operators.skew import lookup
from plumbledger.plans.labour.cleaning import LABOUR
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release, by_value
from plumbledger.sources.schemas import SCHEMAS
from plumbledger.sources.workspace import materialize

UNDATED_REPORTS = "undated_reports"


def merge_reports(release: Release, delivery: DataFrame, holidays: DataFrame) -> None:
    """Upsert reports by site and date, and recompute imputed values for the affected sites.

    Only the latest report per site and day is kept. Undated reports are quarantined. The batch job
    retains resubmitted and undated reports, so the first merge after it reprocesses the full table.
    """
    if LABOUR in release and not release.report.get("one_report_a_day"):
        batch = release.read(LABOUR)
        require_checks(
            "the stored labour",
            {"has its filing times": "received_at" in batch.columns},
        )
        delivery = delivery.unionByName(
            _revert_imputation(batch).join(delivery, "report_id", "left_anti")
        )
        release.drop(LABOUR)
        release.drop(UNDATED_REPORTS)
    is_undated = F.col("work_date").isNull()
    run_concurrently(
        release.spark,
        lambda: _refresh_sites(release, delivery.filter(~is_undated), holidays),
        lambda: release.upsert(
            UNDATED_REPORTS, delivery.filter(is_undated), ["report_id"]
        ),
    )
    release.remember(one_report_a_day=True)
    release.publish()


def _refresh_sites(release: Release, reports: DataFrame, holidays: DataFrame) -> None:
    if LABOUR not in release:
        release.write(
            LABOUR, clean_reports(materialize(get_latest_reports(reports)), holidays)
        )
        return
    release.partition(by_value("site_id"), LABOUR)
    partition_rows = release.read(LABOUR, touching=reports)
    affected_sites = reports.select("site_id").distinct()
    stored = lookup(
        partition_rows, affected_sites, "site_id", "left_semi", row_id="report_id"
    )
    latest_reports = get_latest_reports(reports.unionByName(_revert_imputation(stored)))
    refreshed = clean_reports(materialize(latest_reports, "standing_reports"), holidays)
    release.upsert(LABOUR, changed_rows(refreshed, stored), SITE_DAY)


def _revert_imputation(imputed: DataFrame) -> DataFrame:
    reverted = imputed.withColumns(
        {n: F.when(has_missing_reason(PRESENT), F.col(n)) for n in MEASURES}
    )
    return reverted.select(*SCHEMAS["daily_progress"].names)
