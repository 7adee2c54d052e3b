"""Incremental updates to the stored contract view from new contracts and vendor revisions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.incremental.indexes import IndexedTable
from plumbledger.operators.joins import (
    compute_totals,
    require_totals_preserved,
    require_unique,
)
from plumbledger.plans.billing.vendor_master import (
    VENDOR_ATTRIBUTES,
    build_vendor_state,
)
from plumbledger.plans.billing.views import (
    CONTRACT_VIEW,
    UNMATCHED_VENDORS,
    VENDOR_STATE,
    compute_vendor_exposure,
    join_vendors,
    report_unmatched_vendors,
    publish_contract_view,
)
from plumbledger.sources.releases import Release, by_value
from plumbledger.sources.workspace import materialize

_VIEW = IndexedTable(CONTRACT_VIEW, "contract_id", ("vendor_id",))


def merge_contracts(
    release: Release, contracts: DataFrame, revisions: DataFrame
) -> None:
    """Upsert the incoming contracts and refresh the stored contracts of revised vendors.

    Readers keep the previous view unless the affected partitions have the expected row count and
    total amount.
    """
    require_unique(contracts, "contract_id")
    if CONTRACT_VIEW not in release:
        publish_contract_view(release, contracts, revisions)
        return
    require_checks(
        "the stored contract view", {"has its vendors' state": VENDOR_STATE in release}
    )

    def merge_incoming(stored: DataFrame) -> DataFrame:
        retained = stored.select(*contracts.columns).join(
            contracts, "contract_id", "left_anti"
        )
        return contracts.unionByName(retained)

    revised_vendors = _merge_revisions(release, revisions).select("vendor_id")
    affected = materialize(
        merge_incoming(_VIEW.matching(release, revised_vendors)), "contracts"
    )
    previous_rows = _VIEW.near(release, affected)
    vendor_state = release.read(VENDOR_STATE, touching=affected)
    join_vendors(affected, vendor_state, partial(_VIEW.upsert, release))
    expected_totals = compute_totals(merge_incoming(previous_rows), "contract_amount")
    actual_totals = compute_totals(_VIEW.near(release, affected), "contract_amount")
    require_totals_preserved(expected_totals, actual_totals, "contract_amount")
    if UNMATCHED_VENDORS in release:
        old_vendors = previous_rows.join(affected, "contract_id", "left_semi").select(
            "vendor_id"
        )
        _refresh_orphans(
            release, old_vendors.union(affected.select("vendor_id")).distinct()
        )
    release.publish()


def diff_contract_views(old_release: Release, new_release: Release) -> DataFrame:
    """Return the new view with a `change_kind` of 'inserted', 'updated' or 'unchanged' per row."""
    vendor_attrs = F.struct(*VENDOR_ATTRIBUTES, "unmatched")
    old_view = old_release.read(CONTRACT_VIEW).select(
        "contract_id", vendor_attrs.alias("before")
    )
    change_kind = (
        F.when(F.col("before").isNull(), "inserted")
        .when(vendor_attrs != F.col("before"), "updated")
        .otherwise("unchanged")
    )
    joined = new_release.read(CONTRACT_VIEW).join(old_view, "contract_id", "left")
    return joined.withColumn("change_kind", change_kind).drop("before")


def _merge_revisions(release: Release, revisions: DataFrame) -> DataFrame:
    """Merge revisions into the stored vendor state and return the rows of the revised vendors."""
    release.partition(by_value("vendor_id"), VENDOR_STATE)
    incoming = build_vendor_state(revisions)
    stored = release.read(VENDOR_STATE, touching=revisions).join(
        incoming, "vendor_id", "left_semi"
    )
    latest_attrs = (F.max(name).alias(name) for name in VENDOR_ATTRIBUTES)
    merged = incoming.unionByName(stored).groupBy("vendor_id").agg(*latest_attrs)
    return release.upsert(VENDOR_STATE, merged, ["vendor_id"])


def _refresh_orphans(release: Release, vendor_ids: DataFrame) -> None:
    vendor_state = release.read(VENDOR_STATE, touching=vendor_ids)
    unmatched_ids = materialize(
        vendor_ids.join(vendor_state, "vendor_id", "left_anti"), "orphans"
    )
    orphan_exposure = compute_vendor_exposure(_VIEW.matching(release, unmatched_ids))
    release.upsert(UNMATCHED_VENDORS, orphan_exposure, ["vendor_id"], delete=vendor_ids)
    report_unmatched_vendors(release)
