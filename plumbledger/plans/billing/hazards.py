"""Pre-join diagnostics for duplicate keys, missing keys and totals inflated by fan-out."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.functions.money import parse_money
from plumbledger.functions.numbers import deviation_pct, total
from plumbledger.operators.coercion import filter_parsed_amounts, with_amount
from plumbledger.operators.frames import (
    combine_summaries,
    union_by_name,
    union_with_source,
    summary_table,
)
from plumbledger.operators.joins import DuplicateKeyError, guarded_join, compute_totals
from plumbledger.operators.keys import (
    key_cardinality,
    key_coverage,
    one_to_one_audit,
    rows_per_key,
    summarise_missing,
)
from plumbledger.operators.sketches import profile_columns, hot_keys, estimate_join_size
from plumbledger.plans.billing.spend import deduplicate_payments
from plumbledger.plans.billing.vendor_master import current_vendors
from plumbledger.plans.billing.views import WHOLE_WON_TYPE
from plumbledger.session import run_concurrently
from plumbledger.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

CANDIDATE_KEYS = (
    "contracts.contract_id",
    "contracts.vendor_id",
    "vendor_history.vendor_id",
    "progress_payments.payment_id",
    "progress_payments.contract_id",
    "cost_entries.entry_id",
    "cost_entries.contract_id",
)
FAN_OUT_KEYS = (
    "cost_entries.contract_id",
    "progress_payments.contract_id",
    "contracts.vendor_id",
    "vendor_history.vendor_id",
)
PROFILED_TABLES = ("cost_entries", "vendor_registry", "vendor_history", "contracts")

# Join name -> (left table, right table, join key).
ONE_TO_ONE_JOINS = {
    "reports_audits": ("daily_progress", "labour_audits", "report_id"),
    "records_labels": ("vendor_registry", "vendor_labels", "record_id"),
    "entries_corrections": ("cost_entries", "cost_corrections", "entry_id"),
}
UNGUARDED_JOINS = {
    "contracts_history": ("contracts", "vendor_history", "vendor_id"),
    "contracts_payments": ("contracts", "progress_payments", "contract_id"),
    "costs_payments": ("cost_entries", "progress_payments", "contract_id"),
}

# A key value in at least this share of a table's rows is reported as hot.
HOT_KEY_SHARE = 0.01


def join_hazard_profile(spark: SparkSession, source: str) -> DataFrame:
    """Summarise in one row the loss and fan-out from joining contracts to raw vendor history."""
    contracts, history, payments = read_tables(
        spark, source, "contracts", "vendor_history", "progress_payments"
    )
    per_vendor = rows_per_key(contracts, history, "vendor_id", F.col("contract_amount"))
    contract_count = F.col("left_rows")
    revision_count = F.col("right_rows")
    amount = F.col("measure").cast(WHOLE_WON_TYPE)
    fan_out = F.greatest(revision_count, F.lit(1))
    has_id = F.col("vendor_id").isNotNull()
    profile = combine_summaries(
        _count_rows_and_keys(contracts, "contract"),
        _count_rows_and_keys(payments, "payment"),
        *summarise_missing(
            per_vendor.filter(has_id & (revision_count == 0)), "vendor_id"
        ),
        per_vendor.agg(
            total(revision_count, "bigint").alias("vendor_rows"),
            F.count_if(has_id & (revision_count > 0)).alias("vendor_keys"),
            total(F.when(revision_count == 0, contract_count), "bigint").alias(
                "rows_at_risk"
            ),
            total(F.when(revision_count == 0, amount), WHOLE_WON_TYPE).alias(
                "amount_at_risk"
            ),
            total(amount, WHOLE_WON_TYPE).alias("amount_before"),
            total(contract_count * fan_out, "bigint").alias("rows_after"),
            total(amount * fan_out, WHOLE_WON_TYPE).alias("amount_after"),
        ),
    )
    return profile.select(
        "contract_rows",
        "contract_keys",
        "vendor_rows",
        "vendor_keys",
        "payment_rows",
        "payment_keys",
        "missing_keys",
        "smallest_missing",
        "rows_at_risk",
        "amount_at_risk",
        "amount_before",
        "rows_after",
        "amount_after",
        deviation_pct("amount_after", "amount_before").alias("inflation_pct"),
    )


def join_inflation_by_grade(spark: SparkSession, source: str) -> DataFrame:
    """Compare correct contract totals per grade with those of an unguarded vendor history join.

    The unguarded join is simulated by counting a vendor's totals once per revision.
    """
    contracts, history = read_tables(spark, source, "contracts", "vendor_history")
    vendor_totals = contracts.groupBy(F.col("vendor_id").alias("account")).agg(
        F.count("*").alias("rows"),
        total("contract_amount", WHOLE_WON_TYPE).alias("amount"),
    )
    grades_by_strategy = {
        "naive": history.groupBy("vendor_id", "grade").count(),
        "safe": current_vendors(history).withColumn("count", F.lit(1)),
    }
    combined = union_by_name(
        vendor_totals.join(
            grades, F.col("account").eqNullSafe(F.col("vendor_id")), "left"
        ).select(
            "grade",
            *(
                (F.col(metric) * F.coalesce("count", F.lit(1))).alias(
                    f"{strategy}_{metric}"
                )
                for metric in ("rows", "amount")
            ),
        )
        for strategy, grades in grades_by_strategy.items()
    )
    return (
        combined.groupBy("grade")
        .agg(
            *(
                total(name, data_type).alias(name)
                for name, data_type in combined.dtypes[1:]
            )
        )
        .withColumn("inflation_pct", deviation_pct("naive_amount", "safe_amount"))
    )


def guarded_join_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Run the guarded join on four table pairs, reporting rejections and before/after totals."""
    contracts, history, payments, entries = read_tables(
        spark,
        source,
        "contracts",
        "vendor_history",
        "progress_payments",
        "cost_entries",
    )
    costs = filter_parsed_amounts(with_amount(entries))
    evaluate_contract_join = partial(
        _evaluate_guarded_join, contracts, contracts, "contract_id", "contract_amount"
    )
    evaluate_cost_join = partial(
        _evaluate_guarded_join, costs, entries, "entry_id", "amount"
    )
    results = run_concurrently(
        spark,
        partial(
            evaluate_contract_join,
            "contracts_current",
            current_vendors(history),
            "vendor_id",
        ),
        partial(evaluate_contract_join, "contracts_history", history, "vendor_id"),
        partial(evaluate_contract_join, "contracts_payments", payments, "contract_id"),
        partial(evaluate_cost_join, "costs_contracts", contracts, "contract_id"),
    )
    return summary_table(
        spark,
        results,
        "join_name string, accepted boolean, repeated_keys bigint, "
        "rows_before bigint, measure_before decimal(38,4), "
        "rows_after bigint, measure_after decimal(38,4), unmatched_rows bigint",
    )


def one_to_one_join_audit(spark: SparkSession, source: str) -> DataFrame:
    """Check expected one-to-one relationships and report what an inner join would drop."""
    audits = {
        name: one_to_one_audit(*read_tables(spark, source, left, right), key)
        for name, (left, right, key) in ONE_TO_ONE_JOINS.items()
    }
    return union_with_source("join_name", audits)


def key_cardinality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report uniqueness and duplicate statistics for each candidate join key."""
    reports = {
        name: key_cardinality(*_read_table_and_key(spark, source, name))
        for name in CANDIDATE_KEYS
    }
    return union_with_source("key_name", reports)


def foreign_key_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Report the rows and amounts an inner join would drop for each billing foreign key."""
    contracts, history, entries, payments = read_tables(
        spark,
        source,
        "contracts",
        "vendor_history",
        "cost_entries",
        "progress_payments",
    )
    payments = deduplicate_payments(payments)
    contract_amount = F.col("contract_amount")
    cost_amount = parse_money("amount_raw")
    foreign_keys = {
        "contracts_vendors": (
            contracts,
            history,
            "vendor_id",
            contract_amount,
            "contract_id",
        ),
        "costs_contracts": (entries, contracts, "contract_id", cost_amount, "entry_id"),
        "payments_contracts": (
            payments,
            contracts,
            "contract_id",
            F.col("paid"),
            "payment_id",
        ),
    }
    coverage = run_concurrently(
        spark, *(partial(key_coverage, *args) for args in foreign_keys.values())
    )
    return union_with_source("link_name", dict(zip(foreign_keys, coverage)))


def approx_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the large exports cheaply: null, blank and approximate distinct counts per column."""
    profiles = {
        name: profile_columns(read_table(spark, source, name))
        for name in PROFILED_TABLES
    }
    return union_with_source("table_name", profiles)


def approx_join_hot_keys(spark: SparkSession, source: str) -> DataFrame:
    """Find join key values in at least 1% of a table's rows, where fan-out is most costly."""
    tasks = (
        partial(hot_keys, *_read_table_and_key(spark, source, n), HOT_KEY_SHARE)
        for n in FAN_OUT_KEYS
    )
    reports = (
        df.toDF("key_value", "approx_rows", "keyed_rows")
        for df in run_concurrently(spark, *tasks)
    )
    return union_with_source("key_name", dict(zip(FAN_OUT_KEYS, reports)))


def approx_join_size(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the row count of each unguarded join to within 10%, without running it."""

    def estimate_size(name: str) -> tuple:
        *tables, key = UNGUARDED_JOINS[name]
        left, right = read_tables(spark, source, *tables)
        return name, left.count(), right.count(), estimate_join_size(left, right, key)

    return summary_table(
        spark,
        run_concurrently(
            spark, *(partial(estimate_size, name) for name in UNGUARDED_JOINS)
        ),
        "join_name string, left_rows bigint, right_rows bigint, approx_pairs bigint",
    )


def _read_table_and_key(
    spark: SparkSession, source: str, key_name: str
) -> tuple[DataFrame, str]:
    table, key = key_name.split(".")
    return read_table(spark, source, table), key


def _count_rows_and_keys(df: DataFrame, prefix: str) -> DataFrame:
    return df.agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.count_distinct("contract_id").alias(f"{prefix}_keys"),
    )


def _evaluate_guarded_join(
    left: DataFrame,
    unparsed: DataFrame,
    row_id: str,
    measure: str,
    name: str,
    right: DataFrame,
    key: str,
) -> tuple:
    facts = left.select(*dict.fromkeys([row_id, key, measure]))
    try:
        joined, before, after = guarded_join(
            facts, right.select(key), key, measure, row_id=row_id, keys_from=unparsed
        )
    except DuplicateKeyError as error:
        log.info("refused %s: %s", name, error)
        return (
            name,
            False,
            error.repeated,
            *compute_totals(left, measure),
            None,
            None,
            None,
        )
    return name, True, 0, *before, *after, joined.filter("unmatched").count()
