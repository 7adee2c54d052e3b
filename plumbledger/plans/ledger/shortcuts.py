"""Regression checks that compare rejected shortcuts with the chosen cleaning strategies."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbledger.operators.frames import summary_table
from plumbledger.operators.joins import attach
from plumbledger.plans.billing.hazards import join_hazard_profile
from plumbledger.plans.billing.vendor_master import current_vendors
from plumbledger.plans.costs.profiles import cost_coercion_profile
from plumbledger.plans.labour.accuracy import labour_strategy_totals
from plumbledger.plans.vendors.scoring import vendor_strategy_scoreboard
from plumbledger.session import run_concurrently
from plumbledger.sources.tables import read_tables

# Maps each shortcut name to (shortcut error, chosen strategy error).
ErrorMetrics = dict[str, tuple[float, float]]


def rejected_shortcut_guards(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each rejected shortcut still has a higher error than the chosen strategy."""
    metric_fns = (
        _measure_manhours_error,
        _count_lost_amounts,
        _count_false_positive_pairs,
        _measure_join_fanout,
    )
    results = run_concurrently(
        spark, *(partial(metric_fn, spark, source) for metric_fn in metric_fns)
    )
    return summary_table(
        spark,
        (
            (
                name,
                float(shortcut_error),
                float(chosen_error),
                chosen_error < shortcut_error,
            )
            for metrics in results
            for name, (shortcut_error, chosen_error) in metrics.items()
        ),
        "shortcut string, shortcut_damage double, chosen_damage double, holds boolean",
    )


def _measure_manhours_error(spark: SparkSession, source: str) -> ErrorMetrics:
    strategies = labour_strategy_totals(spark, source).collect()
    abs_errors = {row.strategy: abs(row.total - row.true_total) for row in strategies}
    return {
        name: (abs_errors[name], abs_errors["by_cause"])
        for name in ("drop", "fill_mean")
    }


def _count_lost_amounts(spark: SparkSession, source: str) -> ErrorMetrics:
    profile = cost_coercion_profile(spark, source).first()
    return {"naive_cast": (profile.naive_null, profile.unparseable)}


def _count_false_positive_pairs(spark: SparkSession, source: str) -> ErrorMetrics:
    strategies = vendor_strategy_scoreboard(spark, source).collect()
    false_positives = {
        row.strategy: row.predicted_pairs - row.agreed_pairs for row in strategies
    }
    return {"fuzzy_merge": (false_positives["fuzzy"], false_positives["deterministic"])}


def _measure_join_fanout(spark: SparkSession, source: str) -> ErrorMetrics:
    contracts, history = read_tables(spark, source, "contracts", "vendor_history")
    profile = join_hazard_profile(spark, source).first()
    safe_join_count = attach(contracts, current_vendors(history), "vendor_id").count()
    input_count = profile.contract_rows
    return {
        "raw_join": (profile.rows_after - input_count, safe_join_count - input_count)
    }
