"""Spend and reconciliation reports built on the cleaned billing data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.functions.dates import month_start
from plumbledger.functions.names import name_key
from plumbledger.functions.numbers import total
from plumbledger.operators.coercion import with_amount
from plumbledger.operators.entities import (
    BUSINESS_NO_PREFIX,
    EntityResolution,
    choose_business_numbers,
    attach_pair_details,
    has_business_no,
    find_near_matches,
    resolve_entities,
)
from plumbledger.operators.frames import union_by_name
from plumbledger.operators.ordinals import with_row_number
from plumbledger.operators.skew import lookup
from plumbledger.plans.billing.vendor_master import current_vendors
from plumbledger.plans.billing.views import (
    WHOLE_WON_TYPE,
    build_contract_vendor_lookup,
    with_contract_vendor,
)
from plumbledger.session import run_concurrently
from plumbledger.sources.tables import read_table, read_tables
from plumbledger.sources.workspace import materialize

PAID_TYPE = "decimal(38,2)"

# Payment amounts of this magnitude or more are invalid, as they are for cost entries.
PAYMENT_LIMIT = 1e16


def deduplicate_payments(payments: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate payments and add `paid`: the amount to two decimal places, or null if invalid."""
    amount = F.col("paid_amount")
    deduplicated = payments.select(
        "payment_id", "contract_id", "paid_amount", *extra_cols
    ).distinct()
    valid_amount = F.when(F.abs(amount) < PAYMENT_LIMIT, amount)
    return deduplicated.withColumn("paid", valid_amount.cast("decimal(18,2)"))


def contract_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile each contract with its payments and costs, aggregating both before the join."""
    contracts, payments, entries = read_tables(
        spark, source, "contracts", "progress_payments", "cost_entries"
    )
    rollups = [
        _with_grand_total(
            deduplicate_payments(payments),
            F.count("*").alias("payments"),
            total("paid", PAID_TYPE).alias("paid_total"),
        ),
        _with_grand_total(
            with_amount(entries),
            F.count("*").alias("cost_rows"),
            F.count_if(F.col("amount").isNull()).alias("quarantined_rows"),
            total("amount").alias("cost_total"),
        ),
    ]
    payment_totals, cost_totals = run_concurrently(
        spark, *(partial(materialize, df) for df in rollups)
    )
    metric_cols = [*payment_totals.columns[1:], *cost_totals.columns[1:]]
    result = materialize(
        contracts.select("contract_id", "contract_amount", F.lit(True).alias("signed"))
        .join(payment_totals.dropna(), "contract_id", "full")
        .join(cost_totals.dropna(), "contract_id", "full")
        .withColumns({name: F.coalesce(name, F.lit(0)) for name in metric_cols})
        .select(
            "contract_id",
            "contract_amount",
            *metric_cols,
            _pay_status().alias("pay_status"),
        ),
        "reconciled",
    )

    sources = union_by_name(
        [
            contracts,
            union_by_name([payment_totals, cost_totals]).filter(
                F.col("contract_id").isNull()
            ),
        ]
    )
    sums = [total(name).alias(name) for name in ("contract_amount", *metric_cols)]
    expected, actual = run_concurrently(
        spark, sources.agg(*sums).first, result.agg(*sums).first
    )
    require_checks(
        "reconciliation",
        {f"{n} preserved": actual[n] == expected[n] for n in actual.asDict()},
    )
    return result


def payment_repeated_periods(spark: SparkSession, source: str) -> DataFrame:
    """Find instalments paid more than once under different payment ids, net of reversals.

    `excess_paid` is the period's net total minus its first payout.
    """
    payments = deduplicate_payments(
        read_table(spark, source, "progress_payments"), "period_no"
    )
    is_payout = F.col("paid") > 0
    payout_id = F.when(is_payout, F.col("payment_id"))
    return (
        payments.dropna(subset=["contract_id", "period_no"])
        .groupBy("contract_id", "period_no")
        .agg(
            F.min(payout_id).alias("first_payment_id"),
            F.count_if(is_payout).alias("payouts"),
            F.count_if(F.col("paid") < 0).alias("reversals"),
            total("paid", PAID_TYPE).alias("net_paid"),
            (total("paid", "decimal(37,2)") - F.min_by("paid", payout_id)).alias(
                "excess_paid"
            ),
        )
        .filter(F.col("payouts") > 1)
    )


def grade_month_spend(spark: SparkSession, source: str) -> DataFrame:
    """Report monthly cost by current vendor grade, including unmatched and quarantined rows."""
    entries, contracts, history = read_tables(
        spark, source, "cost_entries", "contracts", "vendor_history"
    )
    month = month_start("posted_at").alias("posted_month")
    vendors = build_contract_vendor_lookup(contracts, history).drop("vendor_name")
    costs = entries.select("entry_id", "contract_id", "amount_raw", month)
    amount = F.col("amount")
    return (
        with_amount(with_contract_vendor(costs, vendors, "entry_id"))
        .groupBy("posted_month", "match_status", "grade")
        .agg(
            F.count(amount).alias("clean_rows"),
            F.count_if(amount.isNull()).alias("quarantined_rows"),
            total(F.when(amount > 0, amount)).alias("charges"),
            total(F.when(amount < 0, amount)).alias("credits"),
            total(amount).alias("net_amount"),
            F.count_distinct("vendor_id").alias("vendor_count"),
        )
    )


def company_contract_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum contract value per company across the vendor accounts whose names resolve to it."""
    registry, contracts, history = read_tables(
        spark, source, "vendor_registry", "contracts", "vendor_history"
    )
    return _company_totals(resolve_entities(registry), contracts, history)


def review_queue_by_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Rank the entity pairs in the review queue by their combined contract value."""
    registry, contracts, history = read_tables(
        spark, source, "vendor_registry", "contracts", "vendor_history"
    )
    resolution = resolve_entities(registry)

    def compute_entity_amounts() -> DataFrame:
        totals = _company_totals(resolution, contracts, history).drop("entity_id")
        amount = F.coalesce("amount_total", F.lit(0)).alias("amount")
        joined = resolution.entities.join(totals, "cluster_key", "left")
        return materialize(
            joined.select("entity_id", amount, has_business_no().alias("numbered"))
        )

    pairs = attach_pair_details(
        *run_concurrently(
            spark,
            lambda: find_near_matches(resolution.entities),
            compute_entity_amounts,
        )
    )
    with_exposure = pairs.select(
        "entity_a",
        "entity_b",
        "similarity",
        "amount_a",
        "amount_b",
        (F.col("amount_a") + F.col("amount_b")).alias("exposure"),
        (F.col("numbered_a") & F.col("numbered_b")).alias("both_numbered"),
    )
    return with_row_number(
        with_exposure, [F.desc("exposure"), "entity_a", "entity_b"], "place"
    )


def _company_totals(
    resolution: EntityResolution, contracts: DataFrame, history: DataFrame
) -> DataFrame:
    vendor_totals = contracts.groupBy("vendor_id").agg(
        F.count("*").alias("contracts"),
        total("contract_amount", WHOLE_WON_TYPE).alias("amount"),
    )
    with_name_key = vendor_totals.join(
        current_vendors(history), "vendor_id", "left"
    ).select(
        *vendor_totals.columns,
        F.nullif(name_key("vendor_name"), F.lit("")).alias("norm_key"),
    )
    business_numbers = choose_business_numbers(resolution.clustered)
    with_business_no = lookup(
        materialize(with_name_key, "accounts"),
        business_numbers,
        "norm_key",
        row_id="vendor_id",
    )
    cluster_key = F.coalesce(
        F.concat(F.lit(BUSINESS_NO_PREFIX), "chosen_no"), "norm_key"
    )
    companies = with_business_no.groupBy(cluster_key.alias("cluster_key")).agg(
        F.count("vendor_id").alias("vendor_accounts"),
        F.sum("contracts").alias("contract_count"),
        F.sum("amount").alias("amount_total"),
    )
    return companies.join(resolution.entities, "cluster_key", "left").select(
        "cluster_key", "entity_id", *companies.columns[1:]
    )


def _with_grand_total(df: DataFrame, *metrics: Column) -> DataFrame:
    """Aggregate metrics per contract, adding a grand total row with a null id in the same pass."""
    return df.dropna(subset=["contract_id"]).rollup("contract_id").agg(*metrics)


def _pay_status() -> Column:
    paid_total = F.col("paid_total")
    contract_amount = F.col("contract_amount")
    return (
        F.when(F.col("signed").isNull(), "no_contract")
        .when(contract_amount.isNull(), "no_amount")
        .when(paid_total == contract_amount, "settled")
        .when(paid_total > contract_amount, "overpaid")
        .otherwise("open")
    )
