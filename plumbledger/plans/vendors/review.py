"""Jobs that queue near-match vendors for manual review and apply the resulting verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.functions.numbers import total
from plumbledger.functions.similarity import similarity
from plumbledger.operators.components import connected_components, label_components
from plumbledger.operators.entities import (
    attach_pair_details,
    has_business_no,
    normalize_records,
    find_near_matches,
    resolve_entities,
    review_queue,
)
from plumbledger.operators.frames import union_by_name
from plumbledger.operators.skew import lookup
from plumbledger.operators.verdicts import (
    find_accepted_groups,
    find_conflict_free_groups,
    get_latest_verdicts,
    filter_within_groups,
)
from plumbledger.plans.vendors.resolution import REVIEW_QUEUE
from plumbledger.sources.releases import Release, publish_table
from plumbledger.sources.tables import read_table, read_tables
from plumbledger.sources.workspace import materialize

MERGED_ENTITIES = "merged_entities"
UNAPPLIED_ACCEPTANCES = "unapplied_acceptances"


def vendor_review_queue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish all entity pairs with near-match names, most similar first, without merging them."""
    entities = resolve_entities(read_table(spark, source, "vendor_registry")).entities
    return publish_table(
        review_queue(entities), output, REVIEW_QUEUE, possibly_incomplete=False
    )


def approx_review_queue(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the queue marked as possibly incomplete, for users who accept a few missing pairs.

    This still uses the exact search: the approximate methods that were evaluated missed over 20%
    of the pairs among names that share an industry term.
    """
    entities = resolve_entities(read_table(spark, source, "vendor_registry")).entities
    return publish_table(
        review_queue(entities), output, REVIEW_QUEUE, possibly_incomplete=True
    )


def name_pair_similarity(spark: SparkSession, source: str) -> DataFrame:
    """Compute the review queue's similarity score in both directions for reviewed record pairs."""
    decisions, registry = read_tables(
        spark, source, "review_decisions", "vendor_registry"
    )
    pairs = decisions.select("decision_id", "record_a", "record_b").distinct()
    reviewed_ids = pairs.select(
        F.explode(F.array("record_a", "record_b")).alias("record_id")
    ).distinct()
    normalized = normalize_records(
        registry.join(reviewed_ids, "record_id", "left_semi")
    )
    name_keys = materialize(normalized.select("record_id", "norm_key"), "judged_keys")
    return (
        attach_pair_details(pairs, name_keys, "record")
        .dropna()
        .select(
            "decision_id",
            similarity("norm_key_a", "norm_key_b")["exact"].alias("similarity"),
            similarity("norm_key_b", "norm_key_a")["exact"].alias("reverse_similarity"),
        )
    )


def review_case_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group queued pairs into cases by connected component, so one reviewer sees related matches."""
    entities = resolve_entities(read_table(spark, source, "vendor_registry")).entities
    pairs = find_near_matches(entities).select("entity_a", "entity_b")
    members = connected_components(pairs).toDF("entity_id", "case_id")
    pair_counts = pairs.groupBy(F.col("entity_a").alias("entity_id")).count()
    cases = (
        members.join(pair_counts, "entity_id", "left")
        .groupBy("case_id")
        .agg(F.count("*").alias("case_entities"), F.sum("count").alias("case_pairs"))
    )
    members_with_counts = lookup(
        members, materialize(cases, "cases"), "case_id", row_id="entity_id"
    )
    return entities.select("entity_id", "vendor_name").join(
        members_with_counts, "entity_id"
    )


def review_decisions_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Apply all accepted matches and publish the merged entity mapping with conflict counts.

    `group_numbers` above 1 means that different business numbers were merged, and
    `broken_rejections` counts the rejected record pairs that were merged transitively.
    """
    registry, decisions = read_tables(
        spark, source, "vendor_registry", "review_decisions"
    )
    resolution = resolve_entities(registry)
    verdicts = get_latest_verdicts(decisions, resolution.records)
    groups = find_accepted_groups(verdicts)
    entities = resolution.entities.select(
        "entity_id", has_business_no().alias("numbered")
    )
    members = label_components(entities, "entity_id", groups, "merged_id")
    violated_rejections = filter_within_groups(verdicts.filter("NOT accepted"), groups)
    group_metrics = (
        union_by_name(
            [members, violated_rejections.select("merged_id", F.lit(1).alias("broken"))]
        )
        .groupBy("merged_id")
        .agg(
            F.count("entity_id").alias("group_entities"),
            F.count_if("numbered").alias("group_numbers"),
            total("broken", "bigint").alias("broken_rejections"),
        )
    )
    mapping = lookup(
        members, materialize(group_metrics, "groups"), "merged_id", row_id="entity_id"
    )
    return publish_table(mapping.drop("numbered"), output, MERGED_ENTITIES)


def review_constrained_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish accepted merges that neither violate a rejection nor combine two business numbers.

    Accepted matches that could not be applied are also published for another review.
    """
    registry, decisions = read_tables(
        spark, source, "vendor_registry", "review_decisions"
    )
    resolution = resolve_entities(registry)
    verdicts = get_latest_verdicts(decisions, resolution.records)
    entities = resolution.entities.select("entity_id")
    release = Release(spark, output)
    mapping = release.write(
        MERGED_ENTITIES,
        label_components(
            entities, "entity_id", find_conflict_free_groups(verdicts), "merged_id"
        ),
    )
    accepted_pairs = verdicts.filter("accepted").select(
        F.least("entity_a", "entity_b").alias("entity_a"),
        F.greatest("entity_a", "entity_b").alias("entity_b"),
    )
    unapplied_pairs = attach_pair_details(accepted_pairs.distinct(), mapping).filter(
        "merged_id_a != merged_id_b"
    )
    release.write(UNAPPLIED_ACCEPTANCES, unapplied_pairs)
    release.publish()
    return mapping
