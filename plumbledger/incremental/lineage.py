"""A persistent vendor master that tracks merge and split lineage and reassigns published facts.

Records, aliases and verdicts accumulate. After each delivery, records are reclustered using all
evidence: registration numbers, names, aliases, and conflict-free accepted pairs. Only the
components affected by the delivery are reclustered, and facts are rewritten only when their
master changes.

A `master_id` stays with its founder record. When a group contains several founders, the oldest
id survives and the others are permanently retired; a group without a founder gets a new id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.functions.numbers import total
from plumbledger.incremental.evidence import Evidence, add_evidence
from plumbledger.incremental.indexes import IndexedTable
from plumbledger.operators.components import label_components
from plumbledger.operators.entities import resolve_entities
from plumbledger.operators.frames import union_by_name, summary_table
from plumbledger.operators.joins import (
    compute_totals,
    require_totals_preserved,
    require_unique,
)
from plumbledger.operators.keys import common_ids, count_ids
from plumbledger.operators.ordinals import with_row_number
from plumbledger.operators.skew import lookup
from plumbledger.operators.verdicts import (
    find_conflict_free_groups,
    get_latest_verdicts,
)
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release, by_id_range
from plumbledger.sources.workspace import materialize

MEMBERSHIP = "master_membership"
EVENTS = "master_events"
FACTS = "master_facts"

_FACTS = IndexedTable(FACTS, "entry_id", ("record_id",))
_MEMBERSHIP_SCHEMA = "record_id bigint, master_id bigint, is_founder boolean"
_FACT_SCHEMA = "entry_id bigint, record_id bigint, amount decimal(20,4)"


def merge_delivery(
    release: Release,
    records: DataFrame,
    aliases: DataFrame,
    decisions: DataFrame,
    facts: DataFrame | None = None,
) -> None:
    """Merge new evidence and facts, then publish the master, its events and the facts together.

    `facts` has a unique `entry_id`, an `amount`, and the `record_id` of the vendor record that it
    was booked against. A fact's `master_id` is null until its vendor record arrives.

    Each event counts the records and previously published facts reassigned from one master to
    another. For new records the event type is 'created' or 'joined'. For existing records it is
    'split' if they form a new master, 'merged' if they include their previous master's founder
    (which retires that master), and 'moved' otherwise.
    """
    spark = release.spark
    empty_facts = summary_table(spark, [], _FACT_SCHEMA)
    facts = empty_facts if facts is None else facts.to(empty_facts.schema)
    _, fact_id_counts = run_concurrently(
        spark,
        lambda: require_unique(records, "record_id"),
        count_ids(facts, "entry_id").first,
    )
    if fact_id_counts.surplus:
        require_unique(facts, "entry_id")
    evidence = add_evidence(release, Evidence(records, aliases, decisions))
    groups = materialize(_groups(evidence), "groups")
    release.partition(by_id_range("record_id"), MEMBERSHIP)
    stored_members = release.read(
        MEMBERSHIP, summary_table(spark, [], _MEMBERSHIP_SCHEMA), groups
    )
    max_issued_id = release.report.get("masters_issued", 0)
    members, created_count = _assign_masters(groups, stored_members, max_issued_id)
    reassignments = members.filter(~F.col("master_id").eqNullSafe(F.col("from_master")))
    release.upsert(
        MEMBERSHIP, reassignments.select(*stored_members.columns), ["record_id"]
    )
    reassigned_facts, retired_count, _ = run_concurrently(
        spark,
        lambda: _merge_facts(release, facts, reassignments),
        reassignments.filter("was_founder").count,
        lambda: _check_masters(release, groups),
    )
    delivery = F.lit(release.version + 1).alias("delivery")
    release.append(
        EVENTS,
        _build_lineage_events(reassignments, reassigned_facts, max_issued_id).select(
            delivery, "*"
        ),
    )
    master_count = release.report.get("masters", 0) + created_count - retired_count
    release.remember(masters=master_count, masters_issued=max_issued_id + created_count)
    release.publish()


def _check_masters(release: Release, groups: DataFrame) -> None:
    members = groups.join(
        release.read(MEMBERSHIP, touching=groups), "record_id", "left"
    )
    record_count, assigned_count, master_count, founder_count = members.agg(
        F.count("*"),
        F.count("master_id"),
        F.count_distinct("master_id"),
        F.count_if("is_founder"),
    ).first()
    require_checks(
        "the vendor master",
        {
            "every record has a master": assigned_count == record_count,
            "every master has its founder": founder_count == master_count,
        },
    )


def _groups(evidence: Evidence) -> DataFrame:
    resolution = resolve_entities(evidence.records, evidence.aliases)
    merges = find_conflict_free_groups(
        get_latest_verdicts(evidence.decisions, resolution.records)
    )
    records = resolution.records.select("record_id", "entity_id")
    return label_components(records, "entity_id", merges, "group", "record_id").drop(
        "entity_id"
    )


def _assign_masters(
    groups: DataFrame, stored_members: DataFrame, max_issued_id: int
) -> tuple[DataFrame, int]:
    """Return each record's current and previous master id, and the number of ids created."""
    previous = stored_members.toDF("record_id", "from_master", "was_founder")
    grouped = materialize(groups.join(previous, "record_id", "left"), "grouped")
    group_masters = grouped.groupBy("group").agg(
        F.min(F.when(F.col("was_founder"), F.col("from_master"))).alias("master_id"),
        F.min("record_id").alias("first_record"),
    )
    unassigned = group_masters.filter(F.col("master_id").isNull()).drop("master_id")
    new_masters = with_row_number(
        unassigned, ["first_record"], "master_id", start=max_issued_id + 1
    )
    is_founder = F.when(
        F.col("master_id") > max_issued_id, F.col("record_id") == F.col("first_record")
    ).otherwise(
        F.col("master_id").eqNullSafe(F.col("from_master")) & F.col("was_founder")
    )
    members = lookup(
        grouped,
        group_masters.dropna().unionByName(new_masters),
        "group",
        row_id="record_id",
    )
    return (
        materialize(members.withColumn("is_founder", is_founder), "members"),
        new_masters.count(),
    )


def _merge_facts(
    release: Release, facts: DataFrame, reassignments: DataFrame
) -> DataFrame:
    """Store incoming facts, and update and return the stored facts of reassigned records.

    New facts are appended, so later reads need not deduplicate them against the stored ones.
    """
    masters = release.read(MEMBERSHIP, touching=facts).select("record_id", "master_id")
    master_changes = reassignments.select("record_id", "from_master", "master_id")
    redelivered_ids = materialize(
        common_ids(_FACTS.near(release, facts), facts, "entry_id"), "resent"
    )

    def join_redelivered_ids(df: DataFrame, how: str) -> DataFrame:
        return lookup(
            df.select(*facts.columns),
            redelivered_ids,
            "entry_id",
            how,
            match_nulls=True,
        )

    def with_master_id(df: DataFrame) -> DataFrame:
        return lookup(df, masters, "record_id", row_id="entry_id")

    stored_facts = facts.limit(0)
    if FACTS in release:
        stored_facts = _FACTS.matching(release, master_changes.select("record_id"))
        stored_facts = materialize(
            join_redelivered_ids(stored_facts, "left_anti"), "booked"
        )
    reassigned_facts = lookup(
        stored_facts, master_changes, "record_id", "inner", row_id="entry_id"
    )
    reassigned_facts = materialize(reassigned_facts, "repointed")
    affected_facts = facts.unionByName(reassigned_facts.select(*facts.columns))

    before_merge = _FACTS.near(release, affected_facts)
    updates = reassigned_facts.drop("from_master")
    if not redelivered_ids.isEmpty():
        updates = updates.unionByName(
            with_master_id(join_redelivered_ids(facts, "left_semi"))
        )
    if FACTS in release:
        _FACTS.upsert(release, updates)
    _FACTS.append(release, with_master_id(join_redelivered_ids(facts, "left_anti")))
    expected = compute_totals(
        join_redelivered_ids(before_merge, "left_anti").unionByName(facts), "amount"
    )
    require_totals_preserved(
        expected,
        compute_totals(_FACTS.near(release, affected_facts), "amount"),
        "amount",
    )
    return reassigned_facts


def _build_lineage_events(
    reassignments: DataFrame, reassigned_facts: DataFrame, max_issued_id: int
) -> DataFrame:
    transition_key = ["from_master", "master_id"]
    records = reassignments.select(*transition_key, "record_id", "was_founder")
    transitions = (
        union_by_name(
            [records, reassigned_facts.select(*transition_key, "entry_id", "amount")]
        )
        .groupBy("from_master", F.col("master_id").alias("to_master"))
        .agg(
            F.count("record_id").alias("records"),
            F.count("entry_id").alias("facts_repointed"),
            total("amount").alias("amount_repointed"),
            F.bool_or("was_founder").alias("retires"),
        )
    )
    is_new_record = F.col("from_master").isNull()
    is_new_master = F.col("to_master") > max_issued_id
    event = (
        F.when(is_new_record & is_new_master, "created")
        .when(is_new_record, "joined")
        .when(is_new_master, "split")
        .when(F.col("retires"), "merged")
        .otherwise("moved")
    )
    return transitions.select(event.alias("event"), "*").drop("retires")
