"""Streaming job that updates vendor entities and their review queue as records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbledger.incremental.look_alikes import (
    ENTITIES,
    find_candidate_entities,
    upsert_entities,
)
from plumbledger.incremental.vendors import RECORDS, recluster
from plumbledger.operators.entities import (
    REVIEW_THRESHOLD,
    attach_pair_details,
    select_representatives,
)
from plumbledger.operators.frames import union_by_name
from plumbledger.operators.similarity_join import SimilarityJoin
from plumbledger.plans.vendors.resolution import REVIEW_QUEUE
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release, by_value
from plumbledger.sources.workspace import materialize
from plumbledger.streaming.feeds import Feed

_PAIR_KEY_COLUMNS = ["cluster_key_a", "cluster_key_b"]


def maintain_review_queue(feed: Feed) -> StreamingQuery:
    """Update and publish the vendor entities and review queue after each micro-batch.

    A new registration number can reassign existing records to another entity or change an entity's
    first record. Only changed and new entities are compared with their candidate matches, and
    their stale pairs are removed from the queue.
    """
    return feed.start(feed.read("vendor_registry"), _apply_records)


def _apply_records(release: Release, batch: DataFrame) -> None:
    reclustered_df = recluster(release, batch)
    RECORDS.upsert(release, reclustered_df.drop("previous_cluster"))
    changed_df = _find_changed_entities(release, reclustered_df)
    upserts_df = changed_df.dropna(subset=["first_record_id"]).drop("previous_key")
    old_and_new_keys = F.explode(F.array("norm_key", "previous_key")).alias("norm_key")
    names_df = changed_df.select("cluster_key", old_and_new_keys).dropna()
    candidates_df = (
        find_candidate_entities(release, names_df)
        if ENTITIES in release
        else upserts_df
    )
    unchanged_df = candidates_df.join(changed_df, "cluster_key", "left_anti")
    entities_df = upserts_df.withColumn("is_new", F.lit(True)).unionByName(
        unchanged_df.withColumn("is_new", F.lit(False))
    )
    run_concurrently(
        release.spark,
        lambda: upsert_entities(release, upserts_df, delete=changed_df),
        lambda: _update_review_queue(
            release, materialize(entities_df, "entities"), changed_df
        ),
    )


def _find_changed_entities(release: Release, reclustered_df: DataFrame) -> DataFrame:
    """Return entities whose first record changed, with null details if no records remain."""
    old_and_new_keys = F.explode(F.array("cluster_key", "previous_cluster")).alias(
        "cluster_key"
    )
    affected_keys_df = reclustered_df.select(old_and_new_keys).dropna().distinct()
    current_df = select_representatives(
        RECORDS.matching(release, affected_keys_df)
    ).drop("records")
    previous_df = (
        release.read(ENTITIES, like=current_df, touching=affected_keys_df)
        .join(affected_keys_df, "cluster_key", "left_semi")
        .selectExpr(
            "cluster_key",
            "first_record_id AS previous_first",
            "norm_key AS previous_key",
        )
    )
    joined_df = current_df.join(previous_df, "cluster_key", "full")
    is_changed = ~F.col("first_record_id").eqNullSafe(F.col("previous_first"))
    return materialize(
        joined_df.filter(is_changed).drop("previous_first"), "changed_entities"
    )


def _update_review_queue(
    release: Release, entities_df: DataFrame, changed_df: DataFrame
) -> None:
    keys_df = entities_df.selectExpr(
        "first_record_id AS id", "norm_key AS text", "is_new"
    )
    pairs_df = materialize(
        SimilarityJoin(keys_df, REVIEW_THRESHOLD).pairs(F.col("is_new")), "new_pairs"
    )
    upserts_df = attach_pair_details(
        pairs_df, entities_df.select("first_record_id", "cluster_key"), "id"
    ).select(*_PAIR_KEY_COLUMNS, F.col("score.shown").alias("similarity"))
    stale_df = changed_df.select("cluster_key", F.lit(True).alias("stale"))
    release.partition(by_value("cluster_key_a"), REVIEW_QUEUE)
    affected_keys_df = union_by_name([entities_df, changed_df]).selectExpr(
        "cluster_key AS cluster_key_a"
    )
    queue_df = attach_pair_details(
        release.read(REVIEW_QUEUE, upserts_df, affected_keys_df),
        stale_df,
        "cluster_key",
    )
    release.upsert(
        REVIEW_QUEUE,
        upserts_df,
        _PAIR_KEY_COLUMNS,
        delete=queue_df.filter("stale_a OR stale_b"),
    )
