"""Incremental vendor entity resolution that keeps entity ids stable as new records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.incremental.indexes import IndexedTable
from plumbledger.operators.entities import (
    assign_clusters,
    normalize_records,
    resolve_entities,
)
from plumbledger.operators.frames import union_by_name
from plumbledger.operators.joins import require_unique
from plumbledger.operators.ordinals import with_row_number
from plumbledger.operators.skew import lookup
from plumbledger.plans.vendors.resolution import (
    ENTITY_IDS,
    REVIEW_QUEUE,
    VENDOR_RECORDS,
    stage_vendor_records,
)
from plumbledger.sources.releases import Release, by_value
from plumbledger.sources.workspace import materialize

RECORDS = IndexedTable(VENDOR_RECORDS, "record_id", ("norm_key", "cluster_key"))


def recluster(release: Release, delivery: DataFrame) -> DataFrame:
    """Return new records and stored records whose cluster changed, with their new cluster.

    `previous_cluster` is null for new records. A record's cluster depends only on the
    records that share its name key, so no other stored records are considered.
    """
    require_unique(delivery, "record_id")
    null_cluster = F.lit(None).cast("string")
    if VENDOR_RECORDS not in release:
        affected = materialize(normalize_records(delivery)).withColumn(
            "previous_cluster", null_cluster
        )
    else:
        stored = RECORDS.near(release, delivery)
        new_records = materialize(
            normalize_records(delivery.join(stored, "record_id", "left_anti")), "unseen"
        )
        name_matches = RECORDS.matching(release, new_records.select("norm_key"))
        existing = name_matches.select(
            *new_records.columns, F.col("cluster_key").alias("previous_cluster")
        )
        affected = materialize(union_by_name([existing, new_records]), "namesakes")
    clustered = assign_clusters(affected)
    cluster_changed = ~F.col("cluster_key").eqNullSafe(F.col("previous_cluster"))
    return materialize(clustered.filter(cluster_changed), "reclustered")


def merge_records(release: Release, delivery: DataFrame) -> None:
    """Insert new records and update stored records reclustered by a new registration number.

    A cluster's `entity_id` never changes. New ids continue from the highest id ever issued,
    so the id of a cluster that no longer exists is never reused. Any previously published
    review queue is now stale and is dropped from the release.
    """
    if VENDOR_RECORDS not in release:
        stage_vendor_records(release, delivery, resolve_entities(delivery))
        release.publish()
        return
    require_checks(
        "the stored resolution", {"has its entity ids": ENTITY_IDS in release}
    )
    release.partition(by_value("cluster_key"), ENTITY_IDS)
    changed = recluster(release, delivery).drop("previous_cluster")
    clusters = changed.groupBy("cluster_key").agg(
        F.min("record_id").alias("first_record_id")
    )
    existing_ids = release.read(ENTITY_IDS, touching=changed)
    new_clusters = clusters.join(existing_ids, "cluster_key", "left_anti")
    max_issued_id = release.read(ENTITY_IDS).count()
    new_ids = with_row_number(
        new_clusters, ["first_record_id"], "entity_id", start=max_issued_id + 1
    )
    ids = existing_ids.union(
        release.append(ENTITY_IDS, new_ids.select(*existing_ids.columns))
    )
    written = RECORDS.upsert(
        release, lookup(changed, ids, "cluster_key", row_id="record_id")
    )
    release.drop(REVIEW_QUEUE)

    id_mapping = written.select(*ids.columns).union(ids).distinct()
    counts = id_mapping.agg(
        F.count("*"), *map(F.count_distinct, id_mapping.columns)
    ).first()
    is_one_to_one = len(set(counts)) == 1
    require_checks(
        "the stored resolution",
        {"entity_id and cluster_key pair one to one": is_one_to_one},
    )
    release.publish()


def diff_vendor_records(earlier: Release, later: Release) -> DataFrame:
    """Classify each record in `later` as 'new', 'moved' or 'same' relative to `earlier`."""
    previous = earlier.read(VENDOR_RECORDS).selectExpr(
        "record_id", "entity_id AS previous_entity_id"
    )
    change_kind = (
        F.when(F.col("previous_entity_id").isNull(), "new")
        .when(F.col("previous_entity_id") != F.col("entity_id"), "moved")
        .otherwise("same")
    )
    current = later.read(VENDOR_RECORDS).select("record_id", "cluster_key", "entity_id")
    return current.join(previous, "record_id", "left").withColumn(
        "change_kind", change_kind
    )
