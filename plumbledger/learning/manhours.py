"""Impute manhours for unfiled reports from a site's surrounding days, calibrated on gate counts."""

from __future__ import annotations

import logging

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from plumbledger.functions.dates import DAY_NAMES
from plumbledger.functions.numbers import finite
from plumbledger.operators.imputation import (
    NOT_SUBMITTED,
    SITE_DAY,
    classify_missing,
    has_missing_reason,
    compute_site_medians,
)
from plumbledger.operators.skew import lookup
from plumbledger.plans.labour.accuracy import filter_confirmed_audits
from plumbledger.session import run_concurrently
from plumbledger.sources.tables import read_tables
from plumbledger.sources.workspace import materialize

log = logging.getLogger(__name__)

# Reports whose id is a multiple of this are held out of training for evaluation.
HOLDOUT_MODULUS = 4

# A reporting gap of this many days at the end of a site's data suggests that work has stopped.
STOPPED_AFTER_DAYS = 7

_SATURDAY = DAY_NAMES.index("Saturday")
_FEATURES = ("stopped", "fading", "saturday", "vs_near", "vs_weekday", "vs_crew")


def learned_manhours_fill(spark: SparkSession, source: str) -> DataFrame:
    """Return the predicted manhours and the site median for each unfiled report.

    Logs the mean absolute error of both on the holdout set.
    """
    reports, holidays, audits = read_tables(
        spark, source, "daily_progress", "holidays", "labour_audits"
    )
    examples = build_unfiled_features(reports, holidays).join(
        filter_confirmed_audits(audits), "report_id", "left"
    )
    examples = examples.withColumn(
        "held_out", F.col("report_id") % HOLDOUT_MODULUS == 0
    )
    examples = materialize(examples, "unfiled_reports")
    predictions = examples.withColumn(
        "predicted_manhours", fit_manhours(examples.filter("NOT held_out"))
    )

    holdout = predictions.filter("held_out").dropna(
        subset=["manhours_true", "median_manhours"]
    )
    actual = F.col("manhours_true")
    errors = (
        F.abs(F.col(name) - actual)
        for name in ("predicted_manhours", "median_manhours")
    )
    log.info(
        "mean absolute error on %d held-out reports: model %s, site median %s",
        *holdout.agg(F.count("*"), *map(F.avg, errors)).first(),
    )
    return predictions.select(
        "report_id", "held_out", "median_manhours", "predicted_manhours"
    )


def build_unfiled_features(reports: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each unfiled report's baseline manhours (`level`) and features relative to it."""
    classified = classify_missing(reports, holidays)
    site_baselines, medians = run_concurrently(
        reports.sparkSession,
        lambda: materialize(_compute_site_baselines(classified), "surroundings"),
        lambda: compute_site_medians(reports),
    )
    unfiled = classified.filter(has_missing_reason(NOT_SUBMITTED)).select(
        "report_id", *SITE_DAY, "crew_size"
    )
    baseline = F.coalesce(finite(F.coalesce("around", "median_manhours")), F.lit(0.0))
    hours_per_worker = F.coalesce(
        "per_worker", F.try_divide("median_manhours", "median_crew_size")
    )
    has_crew = F.col("crew_size").isNotNull()
    is_stopped = ~has_crew & (F.col("silent_to_end") >= STOPPED_AFTER_DAYS)
    use_calendar = ~has_crew & ~is_stopped

    def relative_to_baseline(hours: Column | str) -> Column:
        return F.try_divide(hours, baseline) - 1

    features = {
        "stopped": is_stopped,
        "fading": use_calendar & (F.col("silent_to_end") > 0),
        "saturday": use_calendar & (F.weekday("work_date") == _SATURDAY),
        "vs_near": F.when(use_calendar, relative_to_baseline("near")),
        "vs_weekday": F.when(use_calendar, relative_to_baseline("same_weekday")),
        "vs_crew": relative_to_baseline(F.col("crew_size") * hours_per_worker),
    }
    with_baselines = lookup(unfiled, site_baselines, SITE_DAY, row_id="report_id")
    return lookup(with_baselines, medians, "site_id", row_id="report_id").select(
        "report_id",
        "median_manhours",
        baseline.alias("level"),
        *(
            F.coalesce(finite(features[n].cast("double")), F.lit(0.0)).alias(n)
            for n in _FEATURES
        ),
    )


def fit_manhours(examples: DataFrame) -> Column:
    """Fit on `build_unfiled_features` rows with `manhours_true` and return a prediction column.

    A ridge regression predicts the relative deviation from the baseline, so one model covers
    both large and small sites. With no audited rows, the prediction falls back to the baseline.
    """
    relative_deviation = finite(F.try_divide("manhours_true", "level") - 1).alias(
        "label"
    )
    training = (
        examples.filter(F.col("level") > 0)
        .select("level", relative_deviation, *_FEATURES)
        .dropna()
    )
    factor = F.lit(1.0)
    if training.isEmpty():
        log.warning("no audit to learn from: the estimates are the surrounding levels")
    else:
        assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
        ridge = LinearRegression(weightCol="level", regParam=0.01, solver="normal")
        model = ridge.fit(assembler.transform(training))
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(_FEATURES, model.coefficients)
        )
        factor = sum(terms, factor + model.intercept)
    return F.greatest(finite(F.col("level") * factor), F.lit(0.0))


def _compute_site_baselines(classified: DataFrame) -> DataFrame:
    """Compute rolling mean manhours for each site and working day with an unfiled report.

    Reports are first aggregated to one row per site and day, which bounds the window sizes.
    Geometric means limit the effect of outliers such as a misplaced decimal point.
    """
    daily_stats = (
        classified.filter("working_day AND work_date IS NOT NULL")
        .groupBy(*SITE_DAY)
        .agg(
            F.avg(F.log1p(finite("manhours"))).alias("hours"),
            F.avg(F.log1p(finite(F.try_divide("manhours", "crew_size")))).alias(
                "per_worker"
            ),
            F.bool_or(has_missing_reason(NOT_SUBMITTED)).alias("has_unfiled"),
        )
    )
    day = F.unix_date("work_date")
    weekday = F.weekday("work_date")
    log_hours = F.col("hours")
    site_window = Window.partitionBy("site_id")
    full_day_log_hours = F.when(weekday != _SATURDAY, log_hours)

    def rolling_geomean(
        log_values: Column | str, radius_days: int, window: WindowSpec = site_window
    ) -> Column:
        return F.expm1(
            F.avg(log_values).over(
                window.orderBy(day).rangeBetween(-radius_days, radius_days)
            )
        )

    last_reported_hours = F.expm1(
        F.last(full_day_log_hours, ignorenulls=True).over(site_window.orderBy(day))
    )
    last_reported_day = F.max(F.when(log_hours.isNotNull(), day)).over(site_window)
    trailing_gap_days = F.when(
        day > last_reported_day, F.max(day).over(site_window) - last_reported_day
    ).otherwise(0)
    return daily_stats.select(
        *SITE_DAY,
        "has_unfiled",
        rolling_geomean(full_day_log_hours, 3).alias("near"),
        F.coalesce(
            rolling_geomean(full_day_log_hours, 10),
            rolling_geomean(full_day_log_hours, 30),
            last_reported_hours,
        ).alias("around"),
        rolling_geomean(log_hours, 21, Window.partitionBy("site_id", weekday)).alias(
            "same_weekday"
        ),
        rolling_geomean("per_worker", 30).alias("per_worker"),
        trailing_gap_days.alias("silent_to_end"),
    ).filter("has_unfiled")
