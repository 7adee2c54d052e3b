"""Streaming job that tracks outstanding site reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbledger.functions.dates import DAY_NAMES, week_start
from plumbledger.incremental.labour import UNDATED_REPORTS
from plumbledger.operators.imputation import (
    FILING_ORDER,
    MEASURES,
    NOT_SUBMITTED,
    PRESENT,
    SITE_CLOSED,
    classify_missing,
)
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release
from plumbledger.streaming.feeds import Feed

WEEKLY_STATUS = "weekly_status"

_DAY_COUNTS = {
    "present_days": PRESENT,
    "closed_days": SITE_CLOSED,
    "owed_days": NOT_SUBMITTED,
}


def track_labour_status(feed: Feed, holidays: DataFrame) -> StreamingQuery:
    """Maintain each site's weekly counts of reported, closed and outstanding days.

    The state for each site and week holds the latest filed report per weekday, so a resubmission
    replaces the earlier report however late it arrives. Undated reports go to a separate table.
    """
    report = F.struct(*FILING_ORDER, *MEASURES, "missing_reason")
    # Each undated report is grouped by its own ID and stored at index 0 of that group's array.
    undated = F.when(F.col("work_date").isNull(), F.col("report_id")).alias("undated")
    day_index = F.coalesce(F.weekday("work_date"), F.lit(0))
    latest_reports = F.array(
        *(F.max(F.when(day_index == day, report)) for day in range(len(DAY_NAMES)))
    )
    weekly_df = (
        classify_missing(feed.read("daily_progress"), holidays)
        .groupBy("site_id", week_start("work_date").alias("week_start"), undated)
        .agg(latest_reports.alias("days"))
    )
    return feed.start(weekly_df, _upsert_weekly_status, "update")


def _upsert_weekly_status(release: Release, changed: DataFrame) -> None:
    def count_days(reason: str) -> Column:
        return F.size(
            F.filter("days", lambda day: day["missing_reason"] == reason)
        ).cast("bigint")

    total_hours = F.aggregate(
        F.array_compact("days.manhours"), F.lit(0.0), lambda acc, x: acc + x
    )
    weekly_df = changed.filter(F.col("undated").isNull()).select(
        "site_id",
        "week_start",
        *(count_days(reason).alias(name) for name, reason in _DAY_COUNTS.items()),
        total_hours.alias("reported_manhours"),
    )
    undated_df = changed.filter(F.col("undated").isNotNull()).select(
        "site_id",
        *(F.col("days")[0][name].alias(name) for name in (*FILING_ORDER, *MEASURES)),
    )
    run_concurrently(
        release.spark,
        lambda: release.upsert(WEEKLY_STATUS, weekly_df, ["site_id", "week_start"]),
        lambda: release.upsert(UNDATED_REPORTS, undated_df, ["report_id"]),
    )
