"""Validate the assumptions behind imputing missing labour hours by cause."""

import random
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from plumbledger.plans.labour import accuracy, cleaning, profiles, sql
from plumbledger.sources.tables import read_table
from tests.support.compare import assert_matches_sql
from tests.support.exports import write_exports


def test_missing_hours_cluster_on_sundays(spark, sample):
    profile_df = profiles.labour_missing_profile(spark, sample)
    missing_rate = dict(profile_df.select("day_name", "missing_rate").collect())
    assert (
        missing_rate["Sunday"] > 0.9
        and missing_rate["Monday"] < 0.2
        and missing_rate["Saturday"] < 0.2
    )


def test_imputation_by_cause_is_within_two_percent_of_gate_counts(spark, sample):
    totals_df = accuracy.labour_strategy_totals(spark, sample)
    deviation_by_strategy = dict(
        totals_df.select("strategy", F.abs("deviation_pct")).collect()
    )
    assert (
        deviation_by_strategy.pop("by_cause") < 2 < min(deviation_by_strategy.values())
    )


def test_site_stoppage_detection_reduces_imputation_error(spark, data_dir):
    source = str(data_dir / "sf0.1")
    audits_df = accuracy.filter_confirmed_audits(
        read_table(spark, source, "labour_audits")
    )
    mae = F.avg(F.abs(F.col("manhours") - F.col("manhours_true")))
    baseline_mae, mae_with_stops = (
        job(spark, source)
        .filter("is_estimated")
        .join(audits_df, "report_id")
        .agg(mae)
        .first()[0]
        for job in (cleaning.labour_clean, cleaning.labour_clean_with_stops)
    )
    assert mae_with_stops < baseline_mae


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (cleaning.labour_clean, sql.LABOUR_CLEAN),
        (cleaning.labour_rolling_median_fill, sql.LABOUR_ROLLING_MEDIAN_FILL),
    ],
    ids=["site median", "rolling median"],
)
def test_medians_are_exact_with_skewed_site_key(
    spark, no_broadcast, tmp_path, job, statement
):
    rng = random.Random(3)
    reports = [
        (
            index,
            "hot" if index % 3 else f"site {index % 50}",
            date(2024, 1, 1) + timedelta(days=rng.randrange(60)),
            float(rng.randrange(40)),
            rng.uniform(0, 400) if index % 97 else None,
            datetime(2024, 6, 1),
        )
        for index in range(30_000)
    ]
    source = write_exports(tmp_path, daily_progress=reports)
    assert_matches_sql(job(spark, source), statement, source)
