"""Data profiles of missing manhours and aggregates of the imputed reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbledger.functions.dates import DAY_NAMES, day_name, month_start
from plumbledger.functions.numbers import nan_to_null, total
from plumbledger.operators.calendars import fill_calendar
from plumbledger.operators.imputation import (
    MEASURES,
    NOT_SUBMITTED,
    PRESENT,
    SITE_CLOSED,
    SITE_DAY,
    classify_missing,
    clean_reports,
    has_missing_reason,
    compute_site_medians,
    with_working_day,
)
from plumbledger.operators.medians import group_medians
from plumbledger.operators.skew import lookup
from plumbledger.sources.tables import read_table, read_tables

# Shorter runs of unreported working days are treated as normal reporting delays.
MIN_GAP_DAYS = 3

HOURS_IN_A_DAY = 24


def labour_missing_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile missing manhours per weekday and overall, with drop-null and mean-fill totals."""
    hours = nan_to_null("manhours")
    weekday = F.weekday("work_date")
    group_filters = {name: weekday == index for index, name in enumerate(DAY_NAMES)}
    group_filters |= {"unknown": weekday.isNull(), "all": F.lit(True)}
    group_aggs = [
        F.struct(
            F.lit(name).alias("day_name"),
            F.count_if(in_group).alias("reports"),
            F.count_if(in_group & hours.isNull()).alias("missing_reports"),
            total(F.when(in_group, hours), "double").alias("total_dropped"),
        )
        for name, in_group in group_filters.items()
    ]
    imputed_hours = F.col("missing_reports") * F.col("mean")
    return (
        read_table(spark, source, "daily_progress")
        .agg(F.array(*group_aggs).alias("tallies"), F.avg(hours).alias("mean"))
        .select(F.inline("tallies"), "mean")
        .filter((F.col("reports") > 0) | (F.col("day_name") == "all"))
        .select(
            "day_name",
            "reports",
            "missing_reports",
            F.try_divide("missing_reports", "reports").alias("missing_rate"),
            "total_dropped",
            (F.col("total_dropped") + imputed_hours).alias("total_mean_filled"),
        )
    )


def site_labour_medians(spark: SparkSession, source: str) -> DataFrame:
    """Return each site's report counts by missing reason, medians and whether it can be imputed."""
    reports, holidays = read_tables(spark, source, "daily_progress", "holidays")
    site_stats = (
        classify_missing(reports, holidays)
        .groupBy("site_id")
        .agg(
            F.count_if(has_missing_reason(PRESENT)).alias("present_rows"),
            F.count_if(has_missing_reason(SITE_CLOSED)).alias("closed_rows"),
            F.count_if(has_missing_reason(NOT_SUBMITTED)).alias("unsubmitted_rows"),
            F.avg("manhours").alias("mean_manhours"),
        )
    )
    return site_stats.join(compute_site_medians(reports), "site_id", "left").select(
        "site_id",
        "present_rows",
        "closed_rows",
        "unsubmitted_rows",
        "median_manhours",
        "mean_manhours",
        "median_crew_size",
        ((F.col("present_rows") > 0) | (F.col("unsubmitted_rows") == 0)).alias(
            "fillable"
        ),
    )


def labour_monthly_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum monthly manhours per site, keeping estimates separate so consumers can exclude them."""
    imputed = clean_reports(*read_tables(spark, source, "daily_progress", "holidays"))
    measured_hours = total(F.when(~F.col("is_estimated"), F.col("manhours")), "double")
    estimated_hours = total(F.when(F.col("is_estimated"), F.col("manhours")), "double")
    return imputed.groupBy("site_id", month_start("work_date").alias("work_month")).agg(
        F.count("*").alias("reports"),
        F.count_if(has_missing_reason(SITE_CLOSED)).alias("closed_rows"),
        F.count_if("is_estimated").alias("estimated_rows"),
        measured_hours.alias("measured_manhours"),
        estimated_hours.alias("estimated_manhours"),
        F.try_divide(estimated_hours, measured_hours + estimated_hours).alias(
            "estimated_share"
        ),
    )


def labour_impossible_hours(spark: SparkSession, source: str) -> DataFrame:
    """Return reports exceeding 24 hours per worker, with expected hours at the site's median rate.

    Imputation does not validate reported values, so it would not catch a misplaced decimal point.
    """
    reports = read_table(spark, source, "daily_progress").drop("received_at")
    measured = reports.dropna(subset=MEASURES)
    rates = measured.filter(F.col("crew_size") > 0).withColumn(
        "hours_per_worker", F.col("manhours") / F.col("crew_size")
    )
    is_impossible = F.col("hours_per_worker") > HOURS_IN_A_DAY
    median_rates = group_medians(
        rates.filter(~is_impossible), ["site_id"], ["hours_per_worker"]
    )
    return lookup(
        rates.filter(is_impossible), median_rates, "site_id", row_id="report_id"
    ).select(
        *rates.columns,
        (F.col("crew_size") * F.col("median_hours_per_worker")).alias("usual_manhours"),
    )


def site_absent_days(spark: SparkSession, source: str) -> DataFrame:
    """Return the dates between each site's first and last report that have no report row."""
    reports, holidays = read_tables(spark, source, "daily_progress", "holidays")
    calendar = fill_calendar(reports.select(*SITE_DAY).dropna().distinct(), *SITE_DAY)
    return with_working_day(calendar.filter("is_absent"), holidays).select(
        *SITE_DAY, "working_day", day_name("work_date").alias("day_name")
    )


def labour_reporting_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Find runs of working days with no reported hours; a `still_open` gap suggests closure."""
    reports, holidays = read_tables(spark, source, "daily_progress", "holidays")
    days = (
        reports.dropna(subset=["work_date"])
        .groupBy(*SITE_DAY)
        .agg((F.count(nan_to_null("manhours")) > 0).alias("heard"))
    )
    working_days = with_working_day(fill_calendar(days, *SITE_DAY), holidays).filter(
        "working_day"
    )
    # Gaps and islands: days in the same gap share a running count of reported days. With one row
    # per day, each site's window partition is bounded by its date range.
    site_window = Window.partitionBy("site_id")
    reported_days = F.count_if("heard")
    gap_id = reported_days.over(site_window.orderBy("work_date"))
    return (
        working_days.withColumns(
            {"run": gap_id, "still_open": gap_id == reported_days.over(site_window)}
        )
        .filter(~F.col("heard").eqNullSafe(True))
        .groupBy("site_id", "run", "still_open")
        .agg(
            F.min("work_date").alias("first_day"),
            F.max("work_date").alias("last_day"),
            F.count("*").alias("silent_days"),
        )
        .filter(F.col("silent_days") >= MIN_GAP_DAYS)
        .select("site_id", "first_day", "last_day", "silent_days", "still_open")
    )
