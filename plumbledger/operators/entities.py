"""Deterministic entity resolution of vendor records to companies.

Records are matched on registration number where present. A record without one inherits the most
frequent number for its name key, or else is clustered by name key. Fuzzy matches are never
merged: a false negative leaves two rows to reconcile, but a false positive attributes payment
history to the wrong company.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.names import name_key
from plumbledger.functions.text import is_blank, null_to_empty, strip
from plumbledger.operators.components import connected_components, label_components
from plumbledger.operators.ordinals import with_row_number
from plumbledger.operators.sieve import prefilter_by_pairs
from plumbledger.operators.similarity_join import SimilarityJoin
from plumbledger.operators.skew import is_broadcastable, lookup
from plumbledger.sources.workspace import materialize

BUSINESS_NO_PREFIX = "BRN:"
RECORD_PREFIX = "REC:"

# Entities whose name keys are at least this similar are queued for manual review.
REVIEW_THRESHOLD = 0.78


@dataclass(frozen=True)
class EntityResolution:
    """Materialized records with their `cluster_key`, and the materialized entities they form.

    `entities` has the columns of `select_representatives`, plus a 1-based `entity_id` assigned in
    order of first appearance.
    """

    clustered: DataFrame
    entities: DataFrame

    @cached_property
    def records(self) -> DataFrame:
        """The clustered records with their `entity_id`."""
        entity_ids = self.entities.select("cluster_key", "entity_id")
        return lookup(self.clustered, entity_ids, "cluster_key", row_id="record_id")


def has_business_no(cluster_key: Column | str = "cluster_key") -> Column:
    """Check whether a cluster is keyed by a registration number."""
    return F.startswith(cluster_key, F.lit(BUSINESS_NO_PREFIX))


def normalize_records(registry: DataFrame) -> DataFrame:
    """Return each record's id, name (never null), `norm_key` and `business_no` (null if blank)."""
    return registry.select(
        "record_id",
        null_to_empty("vendor_name_raw").alias("vendor_name_raw"),
        name_key("vendor_name_raw").alias("norm_key"),
        F.when(~is_blank("business_no"), F.col("business_no")).alias("business_no"),
    )


def choose_business_numbers(records: DataFrame, key: str = "norm_key") -> DataFrame:
    """Return each key's most frequent non-null number as `chosen_no`, the smallest on a tie."""
    counts = records.dropna(subset=["business_no"]).groupBy(key, "business_no").count()
    most_frequent = F.min_by("business_no", F.struct(-F.col("count"), "business_no"))
    return counts.groupBy(key).agg(most_frequent.alias("chosen_no"))


def assign_clusters(
    records: DataFrame, key: str = "norm_key", isolate_blank: bool = False
) -> DataFrame:
    """Add `cluster_key` and `brn_inferred`. `records` must hold all rows for each of its keys."""
    is_missing_number = F.col("business_no").isNull()
    eligible_df, fallback_key = records, F.col(key)
    if isolate_blank:
        eligible_df = records.filter(F.col(key) != "")
        singleton_key = F.concat(
            F.lit(RECORD_PREFIX), F.col("record_id").cast("string")
        )
        fallback_key = F.when(F.col(key) == "", singleton_key).otherwise(fallback_key)
    business_no_key = F.concat(
        F.lit(BUSINESS_NO_PREFIX), F.coalesce("business_no", "chosen_no")
    )
    return lookup(
        records, choose_business_numbers(eligible_df, key), key, row_id="record_id"
    ).select(
        *records.columns,
        F.coalesce(business_no_key, fallback_key).alias("cluster_key"),
        (is_missing_number & F.col("chosen_no").isNotNull()).alias("brn_inferred"),
    )


def select_representatives(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's record count and its first record's id, stripped name and key."""
    first_record = F.min_by(F.struct("vendor_name_raw", "norm_key"), "record_id")
    return clustered_df.groupBy("cluster_key").agg(
        F.min("record_id").alias("first_record_id"),
        strip(first_record["vendor_name_raw"]).alias("vendor_name"),
        first_record["norm_key"].alias("norm_key"),
        F.count("*").alias("records"),
    )


def alias_keys(aliases: DataFrame) -> DataFrame:
    """Return the name keys of each row's alias (`a`) and official name (`b`)."""
    return aliases.select(
        name_key("alias_name").alias("a"), name_key("official_name").alias("b")
    )


def find_alias_components(aliases: DataFrame) -> DataFrame:
    """Return the connected components of name keys linked directly or transitively by aliases."""
    keys = alias_keys(aliases)
    return connected_components(keys.filter((F.col("a") != "") & (F.col("b") != "")))


def cluster_records(
    registry: DataFrame, aliases: DataFrame | None = None, isolate_blank: bool = False
) -> DataFrame:
    """Normalize the registry, add `cluster_key` and `brn_inferred`, and materialize the result.

    With `aliases`, linked names share one `family_key` and are treated as the same name. With
    `isolate_blank`, empty name keys are not matched, so records with no registration number and
    a placeholder name or unsupported script form singleton clusters instead of being merged.
    """
    records = normalize_records(registry)
    key = "norm_key"
    if aliases is not None:
        key = "family_key"
        components = find_alias_components(aliases)
        # A non-broadcast lookup scans the records twice, so avoid recomputing the name keys.
        records = (
            records
            if is_broadcastable(components)
            else materialize(records, "name_keys")
        )
        records = label_components(records, "norm_key", components, key, "record_id")
    clustered_df = assign_clusters(
        materialize(records, "name_keys"), key, isolate_blank
    )
    return materialize(clustered_df, "clustered")


def resolve_entities(
    registry: DataFrame, aliases: DataFrame | None = None, isolate_blank: bool = False
) -> EntityResolution:
    """Run `cluster_records`, then assign each cluster a representative name and an `entity_id`."""
    clustered_df = cluster_records(registry, aliases, isolate_blank)
    entities = with_row_number(
        select_representatives(clustered_df), ["first_record_id"], "entity_id"
    )
    return EntityResolution(clustered_df, entities)


def find_near_matches(
    entities: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return materialized pairs of similarly named entities (`entity_a` < `entity_b`).

    `similarity` is the display value and `score` is the exact value.
    """
    keys = entities.select(
        F.col("entity_id").alias("id"), F.col("norm_key").alias("text")
    )
    pairs = SimilarityJoin(keys, threshold).pairs()
    near_matches = pairs.select(
        F.col("id_a").alias("entity_a"),
        F.col("id_b").alias("entity_b"),
        F.col("score.shown").alias("similarity"),
        F.col("score.exact").alias("score"),
    )
    return materialize(near_matches, "near_misses")


def attach_pair_details(
    pairs: DataFrame, details: DataFrame, prefix: str = "entity"
) -> DataFrame:
    """Join `details`, keyed by its first column, to `<prefix>_a` and `<prefix>_b` of every pair.

    Each detail column is added twice, with the suffixes `_a` and `_b`.
    """
    enriched_df = pairs
    for side, other_side in ("ab", "ba"):
        suffixed_df = details.toDF(
            *(f"{name}_{side}" for name in [prefix, *details.columns[1:]])
        )
        join_key = f"{prefix}_{side}"
        other_key = f"{prefix}_{other_side}"
        enriched_df = lookup(
            enriched_df, suffixed_df, join_key, row_id=other_key, keys_from=pairs
        )
    return enriched_df


def review_queue(entities: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Return near matches with their names for manual review, most similar first."""
    names = entities.select("entity_id", F.col("vendor_name").alias("name"))
    pairs = find_near_matches(entities, threshold)
    return (
        attach_pair_details(pairs, prefilter_by_pairs(names, pairs, "entity"))
        .select("entity_a", "name_a", "entity_b", "name_b", "similarity")
        .orderBy(F.desc("similarity"), "entity_a", "entity_b")
    )
