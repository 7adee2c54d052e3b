"""Enrich contracts and costs with vendor attributes, validating that totals are preserved."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.functions.numbers import total
from plumbledger.operators.dimensions import as_of_join
from plumbledger.operators.joins import (
    attach,
    guarded_join,
    compute_totals,
    require_totals_preserved,
    require_unique,
)
from plumbledger.operators.skew import lookup
from plumbledger.plans.billing.vendor_master import (
    REVISION_ORDER,
    current_vendors,
    build_vendor_state,
    get_vendors_from_state,
)
from plumbledger.plans.costs.cleaning import stage_typed
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_tables
from plumbledger.sources.workspace import materialize

CONTRACT_VIEW = "contract_view"
VENDOR_STATE = f"{CONTRACT_VIEW}.vendors"
UNMATCHED_VENDORS = "unmatched_vendors"
COSTS_WITH_VENDOR = "cost_entries_with_vendor"

WHOLE_WON_TYPE = "decimal(38,0)"


def stage_contract_view(
    release: Release, contracts: DataFrame, history: DataFrame
) -> None:
    """Join contracts to their current vendor with `guarded_join` and stage the result."""
    vendor_state = materialize(build_vendor_state(history), "vendors")
    join_vendors(contracts, vendor_state, partial(release.write, CONTRACT_VIEW))
    release.write(VENDOR_STATE, vendor_state)
    release.drop(UNMATCHED_VENDORS)


def join_vendors(
    contracts: DataFrame,
    vendor_state: DataFrame,
    write_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Join contracts to the vendors in a `build_vendor_state` result using `guarded_join`."""
    vendors = get_vendors_from_state(vendor_state)
    measure = "contract_amount"
    guarded_join(
        contracts, vendors, "vendor_id", measure, store=write_fn, row_id="contract_id"
    )


def report_unmatched_vendors(release: Release) -> None:
    """Add the unmatched vendor totals to the release report."""
    summary = release.read(UNMATCHED_VENDORS).agg(
        total("contract_count", "bigint").alias("unmatched_rows"),
        total("amount_retained", WHOLE_WON_TYPE).alias("unmatched_amount"),
        F.count("vendor_id").alias("unmatched_vendor_ids"),
    )
    release.note(**summary.first().asDict())


def publish_contract_view(
    release: Release, contracts: DataFrame, history: DataFrame
) -> None:
    """Publish the contract view and a table of unmatched vendor IDs."""
    stage_contract_view(release, contracts, history)
    release.write(
        UNMATCHED_VENDORS,
        compute_vendor_exposure(release.read(CONTRACT_VIEW).filter("unmatched")),
    )
    report_unmatched_vendors(release)
    release.publish()


def contract_view_build(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish one row per contract with its current vendor, flagging orphans as `unmatched`."""
    release = Release(spark, output)
    publish_contract_view(
        release, *read_tables(spark, source, "contracts", "vendor_history")
    )
    return release.read(CONTRACT_VIEW)


def orphan_vendor_exposure(spark: SparkSession, source: str) -> DataFrame:
    """Report the contract value for each vendor ID that is missing from the vendor master."""
    contracts, history = read_tables(spark, source, "contracts", "vendor_history")
    vendor_ids = history.select("vendor_id").distinct()
    return compute_vendor_exposure(
        lookup(contracts, vendor_ids, "vendor_id", "left_anti", row_id="contract_id")
    )


def contract_point_in_time_view(spark: SparkSession, source: str) -> DataFrame:
    """Return every contract with its vendor's name and grade as of the signing date."""
    contracts, history = read_tables(spark, source, "contracts", "vendor_history")
    status = (
        F.when(~F.col("key_known"), "no_vendor")
        .when(F.col("signed_date").isNull(), "no_date")
        .when(~F.col("in_effect"), "not_yet_effective")
        .otherwise("matched")
    )
    joined = as_of_join(
        contracts,
        history,
        "vendor_id",
        "signed_date",
        **REVISION_ORDER,
        row_id="contract_id",
    )
    view = materialize(
        joined.select(
            *contracts.columns, "vendor_name", "grade", status.alias("match_status")
        ),
        "point_in_time_view",
    )
    before, after = (compute_totals(df, "contract_amount") for df in (contracts, view))
    require_totals_preserved(before, after, "contract_amount")
    return view


def build_contract_vendor_lookup(contracts: DataFrame, history: DataFrame) -> DataFrame:
    """Materialize a lookup from `contract_id` to its vendor; raise if either key is not unique."""
    vendors = current_vendors(history).drop("effective_from")
    contract_keys = contracts.select("contract_id", "vendor_id")
    view = attach(contract_keys, vendors, "vendor_id", row_id="contract_id")
    return run_concurrently(
        contracts.sparkSession,
        lambda: materialize(view, "contract_vendors"),
        lambda: require_unique(vendors, "vendor_id"),
        lambda: require_unique(contracts, "contract_id"),
    )[0]


def with_contract_vendor(
    df: DataFrame,
    vendors_by_contract: DataFrame,
    row_id: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add each row's contract vendor and a `match_status` showing which lookup failed, if any."""
    status = (
        F.when(F.col("unmatched").isNull(), "no_contract")
        .when(F.col("unmatched"), "no_vendor")
        .otherwise("matched")
    )
    joined = lookup(
        df, vendors_by_contract, "contract_id", row_id=row_id, keys_from=keys_from
    )
    return joined.withColumn("match_status", status).drop("unmatched")


def cost_entries_with_vendor(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish parseable cost entries with their contract's vendor and quarantine the rest."""
    entries, contracts, history = read_tables(
        spark, source, "cost_entries", "contracts", "vendor_history"
    )
    release = Release(spark, output)
    vendor_lookup = build_contract_vendor_lookup(contracts, history)

    def with_vendor(df: DataFrame) -> DataFrame:
        return with_contract_vendor(df, vendor_lookup, "entry_id", keys_from=entries)

    cost_columns = ("entry_id", "contract_id", "amount")
    columns = (*cost_columns, "vendor_id", "vendor_name", "grade", "match_status")
    metrics = stage_typed(release, entries, COSTS_WITH_VENDOR, columns, with_vendor)
    staged_df = release.read(COSTS_WITH_VENDOR)
    require_totals_preserved(
        metrics.clean, compute_totals(staged_df, "amount"), "amount"
    )
    release.publish()
    return staged_df


def compute_vendor_exposure(contracts: DataFrame) -> DataFrame:
    """Aggregate contract count, total value and first and last signing dates by vendor ID."""
    return contracts.groupBy("vendor_id").agg(
        F.count("*").alias("contract_count"),
        total("contract_amount", WHOLE_WON_TYPE).alias("amount_retained"),
        F.min("signed_date").alias("first_signed"),
        F.max("signed_date").alias("last_signed"),
    )
