"""Imputation of missing manhours based on why they are missing.

A missing value on a non-working day is a known zero. On a working day it means the report was
never submitted, so it is imputed with the site's median and flagged as an estimate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.dates import is_sunday
from plumbledger.functions.numbers import nan_to_null
from plumbledger.operators.frames import latest_per_key
from plumbledger.operators.medians import group_medians
from plumbledger.operators.skew import lookup

PRESENT = "present"
SITE_CLOSED = "site_closed"
NOT_SUBMITTED = "report_not_submitted"

MEASURES = ("crew_size", "manhours")
SITE_DAY = ["site_id", "work_date"]
FILING_ORDER = ["received_at", "report_id"]


def has_missing_reason(reason: str) -> Column:
    """Check whether a classified report's `missing_reason` equals `reason`."""
    return F.col("missing_reason") == reason


def with_working_day(
    df: DataFrame, holidays: DataFrame, date_col: str = "work_date"
) -> DataFrame:
    """Add `working_day`: false on Sundays and holidays, true otherwise and for a null date."""
    # Safe to broadcast: there is at most one row per date, regardless of input size.
    holiday_dates = F.broadcast(
        holidays.select(F.col("holiday_date").alias("_holiday")).distinct()
    )
    return (
        df.join(holiday_dates, F.col(date_col) == F.col("_holiday"), "left")
        .withColumn("working_day", F.col("_holiday").isNull() & ~is_sunday(date_col))
        .drop("_holiday")
    )


def classify_missing(
    reports: DataFrame, holidays: DataFrame, date_col: str = "work_date"
) -> DataFrame:
    """Add `working_day` and `missing_reason`; NaN measures become null."""
    reason = (
        F.when(F.col("manhours").isNotNull(), PRESENT)
        .when(F.col("working_day"), NOT_SUBMITTED)
        .otherwise(SITE_CLOSED)
    )
    normalized_df = reports.withColumns({name: nan_to_null(name) for name in MEASURES})
    return with_working_day(normalized_df, holidays, date_col).withColumn(
        "missing_reason", reason
    )


def compute_site_medians(reports: DataFrame) -> DataFrame:
    """Compute `median_crew_size` and `median_manhours` per site from reports that have manhours."""
    normalized_df = reports.withColumns({name: nan_to_null(name) for name in MEASURES})
    return group_medians(
        normalized_df.dropna(subset=["manhours"]), ["site_id"], MEASURES, "report_id"
    )


def impute_by_reason(classified_df: DataFrame, medians: DataFrame) -> DataFrame:
    """Impute 0 for closed days and site `medians` for unsubmitted reports; add `is_estimated`."""
    imputed_cols = {
        name: F.when(has_missing_reason(PRESENT), F.col(name))
        .when(has_missing_reason(SITE_CLOSED), 0.0)
        .otherwise(F.col(f"median_{name}"))
        for name in MEASURES
    }
    return (
        lookup(classified_df, medians, "site_id", row_id="report_id")
        .withColumns(imputed_cols)
        .select(
            *classified_df.columns,
            has_missing_reason(NOT_SUBMITTED).alias("is_estimated"),
        )
    )


def clean_reports(reports: DataFrame, holidays: DataFrame) -> DataFrame:
    """Classify and impute missing values. Manhours stay null only if a site never reported any."""
    return impute_by_reason(
        classify_missing(reports, holidays), compute_site_medians(reports)
    )


def get_latest_reports(reports: DataFrame) -> DataFrame:
    """Return the latest report for each site and date, excluding undated reports."""
    return latest_per_key(reports.dropna(subset=["work_date"]), SITE_DAY, FILING_ORDER)
