"""Jobs that impute missing manhours."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.errors import DataQualityError, require_checks
from plumbledger.functions.numbers import total
from plumbledger.operators.calendars import fill_calendar
from plumbledger.operators.imputation import (
    MEASURES,
    NOT_SUBMITTED,
    PRESENT,
    SITE_CLOSED,
    SITE_DAY,
    classify_missing,
    clean_reports,
    impute_by_reason,
    has_missing_reason,
    compute_site_medians,
    get_latest_reports,
)
from plumbledger.operators.medians import group_medians
from plumbledger.operators.skew import lookup
from plumbledger.plans.labour.profiles import labour_reporting_gaps
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_tables
from plumbledger.sources.workspace import materialize

log = logging.getLogger(__name__)

LABOUR = "labour"

# The rolling median window extends this many calendar days before and after the work date.
ROLLING_DAYS = 14

SITE_STOPPED = "site_stopped"

# A trailing reporting gap of at least this many working days (a full week) marks a site as stopped.
STOPPED_AFTER_SILENT_DAYS = 6


def stage_labour(release: Release, reports: DataFrame, holidays: DataFrame) -> None:
    """Stage the imputed reports and check the row count is preserved and no manhours are null."""
    imputed = release.write(LABOUR, clean_reports(reports, holidays))
    metrics = imputed.agg(
        F.count("*").alias("reports"),
        F.count_if(has_missing_reason(SITE_CLOSED)).alias("known_zeros"),
        F.count_if("is_estimated").alias("estimates"),
        F.count_if(F.col("manhours").isNull()).alias("unfilled"),
        total("manhours", "double").alias("total_manhours"),
    ).first()
    release.note(**metrics.asDict())
    require_checks(
        "labour cleaning",
        {
            "no null manhours": metrics.unfilled == 0,
            "row count preserved": metrics.reports == reports.count(),
        },
    )
    release.remember(one_report_a_day=False)


def labour_clean(
    spark: SparkSession, source: str, output: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Publish site reports, imputing zeros for closed days and flagged estimates if unsubmitted.

    If a check fails, nothing is published. The error is raised when `strict` is set; otherwise it
    is logged and the staged rows are returned so that any remaining nulls can be inspected.
    """
    release = Release(spark, output)
    reports, holidays = read_tables(spark, source, "daily_progress", "holidays")
    try:
        stage_labour(release, reports, holidays)
    except DataQualityError as exc:
        if strict:
            raise
        log.error("nothing was published: %s", exc)
    else:
        release.publish()
    return release.read(LABOUR).drop("received_at")


def labour_clean_with_stops(spark: SparkSession, source: str) -> DataFrame:
    """Return the imputed reports, zero-filling unsubmitted ones after a site stops permanently.

    These rows get a third missing reason, `site_stopped`, as median imputation would overstate
    their hours. A stop is only inferred from a reporting gap, so they stay flagged as estimates.
    """
    reports, holidays = read_tables(spark, source, "daily_progress", "holidays")
    stop_dates = (
        labour_reporting_gaps(spark, source)
        .filter(
            F.col("still_open") & (F.col("silent_days") >= STOPPED_AFTER_SILENT_DAYS)
        )
        .select("site_id", F.col("first_day").alias("stopped_on"))
    )
    stop_dates, imputed = run_concurrently(
        spark,
        lambda: materialize(stop_dates, "site_stops"),
        lambda: clean_reports(reports.drop("received_at"), holidays),
    )
    has_stopped = has_missing_reason(NOT_SUBMITTED) & (
        F.col("work_date") >= F.col("stopped_on")
    )
    overrides = {**dict.fromkeys(MEASURES, 0.0), "missing_reason": SITE_STOPPED}
    return (
        lookup(imputed, stop_dates, "site_id", row_id="report_id", keys_from=reports)
        .withColumns(
            {
                c: F.when(has_stopped, value).otherwise(F.col(c))
                for c, value in overrides.items()
            }
        )
        .drop("stopped_on")
    )


def labour_complete_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate to the latest report per site and day, add missing dates, and impute values."""
    reports, holidays = read_tables(spark, source, "daily_progress", "holidays")
    latest = materialize(
        get_latest_reports(reports).drop("received_at"), "standing_reports"
    )
    calendar = classify_missing(fill_calendar(latest, *SITE_DAY), holidays)
    return impute_by_reason(calendar, compute_site_medians(latest)).select(
        *SITE_DAY, "report_id", *MEASURES, "missing_reason", "is_estimated"
    )


def labour_rolling_median_fill(spark: SparkSession, source: str) -> DataFrame:
    """Impute each unsubmitted report with a rolling median, which tracks changes in crew size.

    `basis` records the source of the estimate: the rolling median ('rolling'), the site median as
    a fallback ('site'), or 'none' if neither is available.
    """
    reports, holidays = read_tables(spark, source, "daily_progress", "holidays")
    classified = classify_missing(reports, holidays)
    unsubmitted = classified.filter(has_missing_reason(NOT_SUBMITTED)).select(
        "report_id", *SITE_DAY
    )
    unsubmitted = materialize(unsubmitted, "unfiled_reports")
    rolling_medians, site_medians = run_concurrently(
        spark,
        lambda: _compute_rolling_medians(
            classified.filter(has_missing_reason(PRESENT)), unsubmitted
        ),
        lambda: compute_site_medians(reports).select("site_id", "median_manhours"),
    )
    basis = (
        F.when(F.col("median_nearby").isNotNull(), "rolling")
        .when(F.col("median_manhours").isNotNull(), "site")
        .otherwise("none")
    )
    with_rolling_medians = lookup(
        unsubmitted, rolling_medians, SITE_DAY, row_id="report_id"
    )
    return lookup(
        with_rolling_medians, site_medians, "site_id", row_id="report_id"
    ).select(
        *unsubmitted.columns,
        F.coalesce("count_nearby", F.lit(0)).alias("neighbours"),
        F.coalesce("median_nearby", "median_manhours").alias("manhours"),
        basis.alias("basis"),
    )


def _compute_rolling_medians(submitted: DataFrame, unsubmitted: DataFrame) -> DataFrame:
    """Return the rolling median of manhours for each site and day with an unsubmitted report.

    Reports are joined to distinct dates rather than to other reports, which bounds the join
    fan-out by the window length.
    """
    # Date buckets are as long as the window, so each window spans at most two buckets.
    window_days = 2 * ROLLING_DAYS + 1
    epoch_day = F.unix_date("work_date")
    buckets = F.sequence(
        *(
            F.floor((epoch_day + offset) / window_days)
            for offset in (-ROLLING_DAYS, ROLLING_DAYS)
        )
    )
    target_days = (
        unsubmitted.select(*SITE_DAY)
        .dropna()
        .distinct()
        .withColumn("period", F.explode(buckets))
    )
    observations = submitted.select(
        "report_id",
        "site_id",
        F.floor(epoch_day / window_days).alias("period"),
        epoch_day.alias("seen_on"),
        F.col("manhours").alias("nearby"),
    )
    joined = lookup(
        observations, target_days, ["site_id", "period"], "inner", row_id="report_id"
    )
    in_window = joined.filter(F.abs(epoch_day - F.col("seen_on")) <= ROLLING_DAYS)
    return group_medians(in_window, SITE_DAY, ["nearby"], "report_id")
