"""Build the vendor master from all confirmed matches and join costs on their booked vendor key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.functions.numbers import total
from plumbledger.operators.coercion import CLEAN_COLUMNS
from plumbledger.operators.components import label_components
from plumbledger.operators.entities import (
    BUSINESS_NO_PREFIX,
    attach_pair_details,
    has_business_no,
    resolve_entities,
)
from plumbledger.operators.frames import union_by_name
from plumbledger.operators.joins import Totals, require_totals_preserved
from plumbledger.operators.skew import lookup
from plumbledger.operators.verdicts import (
    OLDEST_FIRST,
    find_conflict_free_groups,
    get_latest_verdicts,
)
from plumbledger.plans.costs.bookings import build_booking_lookup
from plumbledger.plans.costs.cleaning import stage_typed
from plumbledger.plans.vendors.review import UNAPPLIED_ACCEPTANCES
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_tables
from plumbledger.sources.workspace import materialize

MASTER = "vendor_master"
RECORD_GROUPS = "record_groups"
FACTS = "vendor_facts"

# Each group is keyed by its minimum record ID.
_GROUP_KEY = "first_record_id"


def vendor_master_publish(
    spark: SparkSession, source: str, output: str | None = None, tolerance: float = 0
) -> DataFrame:
    """Publish and return the vendor master, with cost totals for each company.

    Companies are resolved from business numbers, names, aliases and review verdicts. Accepted
    matches are applied oldest first. Those that conflict with a rejection or would merge two
    business numbers are skipped and published for another review. Costs with no matching record
    are kept, flagged and aggregated into one extra master row. Nothing is published unless the
    join preserves the cost row count and keeps the total amount within `tolerance`.
    """
    registry, aliases, decisions = read_tables(
        spark, source, "vendor_registry", "vendor_alias_log", "review_decisions"
    )
    release = Release(spark, output)
    companies = _stage_groups(release, registry, aliases, decisions)
    entries, bookings = read_tables(spark, source, "cost_entries", "cost_bookings")
    booking_lookup = build_booking_lookup(bookings, release.read(RECORD_GROUPS))

    def add_group_key(typed_entries: DataFrame) -> DataFrame:
        return typed_entries.join(booking_lookup, "entry_id", "left").withColumn(
            "unmatched", F.isnull(_GROUP_KEY)
        )

    ingest_stats = stage_typed(
        release,
        entries,
        FACTS,
        (*CLEAN_COLUMNS, _GROUP_KEY, "unmatched"),
        add_group_key,
    )
    grouped_facts = release.read(FACTS).groupBy(_GROUP_KEY)
    costs = grouped_facts.agg(
        F.count("*").alias("facts"), total("amount").alias("amount_total")
    )
    master = release.write(
        MASTER,
        union_by_name([companies, costs])
        .groupBy(_GROUP_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("vendor_name", "business_no")),
            *(total(name, "bigint").alias(name) for name in ("records", "facts")),
            total("amount_total").alias("amount_total"),
        ),
    )
    master_totals = Totals(
        *master.agg(total("facts", "bigint"), total("amount_total")).first()
    )
    require_totals_preserved(ingest_stats.clean, master_totals, "amount", tolerance)
    release.publish()
    return master


def _stage_groups(
    release: Release, registry: DataFrame, aliases: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Write the record-to-group mapping and unapplied accepted matches, and return the groups."""
    resolution = resolve_entities(registry, aliases)
    verdicts = get_latest_verdicts(decisions, resolution.records)
    merges = find_conflict_free_groups(verdicts, order=OLDEST_FIRST)
    entities = label_components(resolution.entities, "entity_id", merges, "merged_id")
    business_no = F.when(
        has_business_no(), F.substr("cluster_key", F.lit(len(BUSINESS_NO_PREFIX) + 1))
    )
    groups = materialize(
        entities.groupBy("merged_id").agg(
            F.min(_GROUP_KEY).alias(_GROUP_KEY),
            F.min_by("vendor_name", _GROUP_KEY).alias("vendor_name"),
            F.max(business_no).alias("business_no"),
            F.sum("records").alias("records"),
        ),
        "groups",
    )
    clusters = entities.select("cluster_key", "merged_id")
    cluster_groups = lookup(
        clusters,
        groups.select("merged_id", _GROUP_KEY),
        "merged_id",
        row_id="cluster_key",
    )
    records_with_group = lookup(
        resolution.clustered,
        materialize(cluster_groups),
        "cluster_key",
        row_id="record_id",
    )
    record_groups = release.write(
        RECORD_GROUPS, records_with_group.select("record_id", _GROUP_KEY)
    )

    accepted_pairs = verdicts.filter("accepted").select(
        "decision_id", "record_a", "record_b"
    )
    pairs_with_groups = attach_pair_details(accepted_pairs, record_groups, "record")
    release.write(
        UNAPPLIED_ACCEPTANCES,
        pairs_with_groups.filter(f"{_GROUP_KEY}_a != {_GROUP_KEY}_b"),
    )
    return groups.drop("merged_id")
