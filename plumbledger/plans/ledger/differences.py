"""Publish releases of the corrected ledger and diff two releases to produce an audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.functions.numbers import total
from plumbledger.operators.coercion import (
    filter_parsed_amounts,
    get_latest_corrections,
    with_amount,
)
from plumbledger.operators.entities import cluster_records
from plumbledger.operators.joins import require_unique
from plumbledger.operators.keys import count_ids
from plumbledger.plans.costs.bookings import build_booking_lookup
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_tables

BOOKED_LEDGER = "booked_ledger"
DIFFERENCES = "ledger_differences"
BOOKED_LEDGER_INPUTS = (
    "cost_entries",
    "cost_corrections",
    "cost_bookings",
    "vendor_registry",
)


def publish_booked_ledger(
    release: Release,
    entries: DataFrame,
    corrections: DataFrame,
    bookings: DataFrame,
    registry: DataFrame,
) -> None:
    """Apply the latest corrections, join vendors and publish the entries with parseable amounts."""
    updates = get_latest_corrections(corrections).selectExpr(
        "entry_id", "struct(amount_raw) AS new"
    )
    amount_raw = F.when(F.isnull("new"), F.col("amount_raw")).otherwise(
        F.col("new.amount_raw")
    )
    vendors = build_booking_lookup(
        bookings, cluster_records(registry).select("record_id", "cluster_key")
    )
    joined = entries.join(updates, "entry_id", "left").join(vendors, "entry_id", "left")
    ledger = filter_parsed_amounts(
        with_amount(joined.withColumn("amount_raw", amount_raw))
    )
    staged = release.write(
        BOOKED_LEDGER, ledger.select("entry_id", "amount", "cluster_key")
    )
    require_unique(staged, "entry_id")
    release.publish()


def booked_ledger_publish(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish and return the corrected cost entries with the vendor each was booked against."""
    release = Release(spark, output)
    publish_booked_ledger(release, *read_tables(spark, source, *BOOKED_LEDGER_INPUTS))
    return release.read(BOOKED_LEDGER)


def compare_releases(
    spark: SparkSession, old_path: str, new_path: str, output: str | None = None
) -> DataFrame:
    """Publish the entries 'added', 'removed' or 'changed' between the ledgers at two locations.

    A ledger with duplicate `entry_id` values fails validation. The diff is published only if it
    reconciles with the overall change in row count and total amount.
    """
    ledgers = [
        Release(spark, path).read(BOOKED_LEDGER) for path in (old_path, new_path)
    ]
    old_metrics, new_metrics = (
        count_ids(df, "entry_id", amount=total("amount")).first() for df in ledgers
    )
    for path, metrics in ((old_path, old_metrics), (new_path, new_metrics)):
        require_checks(
            f"the ledger at {path}", {"entry_id unique": metrics.surplus == 0}
        )

    old_ledger, new_ledger = (
        df.select("entry_id", F.struct("amount", "cluster_key").alias(side))
        for side, df in zip(("before", "after"), ledgers)
    )
    before, after = F.col("before"), F.col("after")
    change_kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    amount_change = F.zeroifnull(after.amount) - F.zeroifnull(before.amount)
    diff = old_ledger.join(new_ledger, "entry_id", "full").filter(
        ~before.eqNullSafe(after)
    )
    release = Release(spark, output)
    staged = release.write(
        DIFFERENCES,
        diff.select(
            "entry_id",
            change_kind.alias("change_kind"),
            before.amount.alias("amount_before"),
            after.amount.alias("amount_after"),
            amount_change.cast("decimal(38,4)").alias("amount_change"),
            before.cluster_key.alias("cluster_key_before"),
            after.cluster_key.alias("cluster_key_after"),
        ),
    )
    summary = staged.agg(
        *(
            F.count_if(F.col("change_kind") == k).alias(k)
            for k in ("added", "removed", "changed")
        ),
        total("amount_change").alias("amount_change"),
    ).first()
    require_checks(
        "the ledger differences",
        {
            "explain the row count": summary.added - summary.removed
            == new_metrics.rows - old_metrics.rows,
            "explain the amount total": summary.amount_change
            == new_metrics.amount - old_metrics.amount,
        },
    )
    release.note(**summary.asDict())
    release.publish()
    return staged
