"""Streaming jobs that maintain the vendor dimension and enrich incoming payments with it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbledger.functions.numbers import nan_to_null
from plumbledger.operators.dimensions import latest_non_null
from plumbledger.operators.joins import require_unique
from plumbledger.plans.billing.vendor_master import REVISION_ORDER, VENDOR_ATTRIBUTES
from plumbledger.plans.billing.views import (
    build_contract_vendor_lookup,
    with_contract_vendor,
)
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release
from plumbledger.streaming.feeds import Feed

CURRENT_VENDORS = "current_vendors"
UNASSIGNED_REVISIONS = "unassigned_revisions"
PAYMENTS = "payments_with_vendor"


def maintain_current_vendors(feed: Feed) -> StreamingQuery:
    """Maintain one current row per vendor from revisions that may arrive out of order.

    A late-arriving older revision can fill a column that newer ones left null, but never overwrites
    their values. Revisions without a vendor id are written to `UNASSIGNED_REVISIONS`.
    """
    unassigned_id = F.when(F.col("vendor_id").isNull(), F.col("revision_id")).alias(
        "revision_id"
    )
    vendors_df = (
        feed.read("vendor_history")
        .groupBy("vendor_id", unassigned_id)
        .agg(
            *(
                latest_non_null(name, **REVISION_ORDER)["value"].alias(name)
                for name in VENDOR_ATTRIBUTES
            )
        )
    )
    return feed.start(vendors_df, _upsert_vendors, "update")


def _upsert_vendors(release: Release, changed: DataFrame) -> None:
    vendors_df = changed.dropna(subset=["vendor_id"]).drop("revision_id")
    unassigned_df = changed.filter(F.col("vendor_id").isNull()).drop("vendor_id")
    run_concurrently(
        release.spark,
        lambda: require_unique(vendors_df, "vendor_id"),
        lambda: release.upsert(CURRENT_VENDORS, vendors_df, ["vendor_id"]),
        lambda: release.upsert(UNASSIGNED_REVISIONS, unassigned_df, ["revision_id"]),
    )


def attach_vendor_to_payments(
    feed: Feed, contracts: DataFrame, history: DataFrame
) -> StreamingQuery:
    """Append deduplicated payments with their contract's current vendor; keep and flag orphans.

    A payment can be redelivered at any time, so deduplicating in the state store would require
    unbounded state. Instead, each batch is anti-joined against the published table, reading only
    the ids within the batch's id range.
    """
    vendors_df = build_contract_vendor_lookup(contracts, history).drop("vendor_name")

    def append_new_payments(release: Release, batch: DataFrame) -> None:
        new_df = batch.distinct()
        if PAYMENTS in release:
            id_range = batch.agg(F.min("payment_id"), F.max("payment_id")).first()
            existing_df = release.read(PAYMENTS).filter(
                F.col("payment_id").between(*id_range)
            )
            new_df = new_df.join(
                existing_df.select("payment_id"), "payment_id", "left_anti"
            )
        release.append(PAYMENTS, with_contract_vendor(new_df, vendors_df, "payment_id"))

    payments_df = feed.read("progress_payments").select(
        "payment_id",
        "contract_id",
        nan_to_null("paid_amount").alias("paid_amount"),
        "paid_at",
    )
    return feed.start(payments_df, append_new_payments)
