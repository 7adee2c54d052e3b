"""Evaluate imputation accuracy against audited manhours recorded at the site gate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.functions.numbers import deviation_pct, total
from plumbledger.functions.text import parse_boolean
from plumbledger.operators.imputation import PRESENT, clean_reports, has_missing_reason
from plumbledger.operators.joins import require_one_to_one
from plumbledger.sources.tables import read_tables
from plumbledger.sources.workspace import materialize


def filter_confirmed_audits(audits: DataFrame) -> DataFrame:
    """Return (`report_id`, `manhours_true`) for confirmed audits, dropping missing values."""
    return (
        audits.filter(parse_boolean("confirmed"))
        .select("report_id", "manhours_true")
        .dropna()
    )


def labour_strategy_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compare dropping nulls, zero fill, mean fill and imputation by reason to audited totals."""
    reports, holidays, audits = read_tables(
        spark, source, "daily_progress", "holidays", "labour_audits"
    )
    require_one_to_one(reports, audits, "report_id")
    is_audited = F.col("manhours_true").isNotNull()
    reported_hours = F.when(has_missing_reason(PRESENT), F.col("manhours"))
    observed = F.when(is_audited, reported_hours)
    imputed = F.when(is_audited, F.col("manhours"))
    null_count = F.count_if(is_audited & reported_hours.isNull())
    mean_hours = F.avg(reported_hours)
    aggs_by_strategy = {
        "drop": (F.count(observed), total(observed, "double")),
        "fill_zero": (F.count(observed) + null_count, total(observed, "double")),
        "fill_mean": (
            F.count(observed) + F.when(mean_hours.isNotNull(), null_count).otherwise(0),
            total(observed, "double") + F.coalesce(null_count * mean_hours, F.lit(0.0)),
        ),
        "by_cause": (F.count(imputed), total(imputed, "double")),
    }
    strategy_structs = [
        F.struct(
            F.lit(strategy).alias("strategy"),
            count.alias("reports"),
            hours.alias("total"),
        )
        for strategy, (count, hours) in aggs_by_strategy.items()
    ]
    return (
        clean_reports(reports, holidays)
        .join(filter_confirmed_audits(audits), "report_id", "left")
        .agg(
            F.array(*strategy_structs).alias("outcomes"),
            total("manhours_true", "double").alias("true_total"),
        )
        .select(F.inline("outcomes"), "true_total")
        .withColumn("deviation_pct", deviation_pct("total", "true_total"))
    )


def labour_fill_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """The mean absolute error of the estimates per site, and overall under a null site."""
    reports, holidays, audits = read_tables(
        spark, source, "daily_progress", "holidays", "labour_audits"
    )
    estimates = (
        clean_reports(reports, holidays)
        .filter("is_estimated")
        .dropna(subset=["manhours"])
    )
    site_errors = materialize(
        estimates.join(filter_confirmed_audits(audits), "report_id")
        .groupBy("site_id")
        .agg(
            F.count("*").alias("estimated_rows"),
            F.sum("manhours").alias("estimated_total"),
            F.sum("manhours_true").alias("true_total"),
            F.sum(F.abs(F.col("manhours") - F.col("manhours_true"))).alias("error"),
        ),
        "site_errors",
    )
    overall = site_errors.agg(
        *(total(c, dtype).alias(c) for c, dtype in site_errors.dtypes[1:])
    )
    return (
        site_errors.unionByName(overall, allowMissingColumns=True)
        .withColumn("mae", F.try_divide("error", "estimated_rows"))
        .drop("error")
    )
