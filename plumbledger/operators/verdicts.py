"""Apply manual review verdicts on record pairs to resolved entities."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.text import parse_boolean
from plumbledger.operators.components import connected_components, label_components
from plumbledger.operators.entities import attach_pair_details, has_business_no
from plumbledger.operators.frames import latest_per_key, union_by_name
from plumbledger.operators.skew import lookup
from plumbledger.sources.workspace import materialize

# Maximum number of accepted verdicts applied by a single task.
VERDICTS_PER_TASK = 200_000

ENTITY_ORDER = ("entity_a", "entity_b")
OLDEST_FIRST = ("decided_at", "decision_id")

_LINK_COLUMNS = ("entity_a", "entity_b", "numbered_a", "numbered_b", "accepted")


def get_latest_verdicts(decisions: DataFrame, records: DataFrame) -> DataFrame:
    """Return the latest parseable verdict for each pair of known records in different entities.

    Columns: `entity_a`, `entity_b`, `numbered_a` / `numbered_b` (whether each has a business
    number), `accepted`, and the decision's `decided_at`, `decision_id`, `record_a` and `record_b`.
    """
    parsed = decisions.select(
        F.least("record_a", "record_b").alias("record_a"),
        F.greatest("record_a", "record_b").alias("record_b"),
        parse_boolean("same_company").alias("accepted"),
        "decided_at",
        "decision_id",
    ).dropna(subset=["accepted"])
    latest = latest_per_key(parsed, ["record_a", "record_b"], OLDEST_FIRST)
    record_entities = records.select(
        "record_id",
        F.col("entity_id").alias("entity"),
        has_business_no().alias("numbered"),
    )
    with_entities = attach_pair_details(
        latest, materialize(record_entities, "record_entities"), "record"
    )
    cross_entity = with_entities.filter(F.col("entity_a") != F.col("entity_b"))
    verdicts = cross_entity.select(
        *_LINK_COLUMNS, *OLDEST_FIRST, "record_a", "record_b"
    )
    return materialize(verdicts, "verdicts")


def find_accepted_groups(verdicts: DataFrame) -> DataFrame:
    """Return the connected components of accepted entity pairs, ignoring conflicts."""
    return connected_components(
        verdicts.filter("accepted").select("entity_a", "entity_b")
    )


def filter_within_groups(verdicts: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep verdicts whose two entities share a group, adding the group id as `merged_id`."""
    with_groups = attach_pair_details(verdicts, groups.toDF("entity_id", "group"))
    intra_group = with_groups.filter(F.col("group_a") == F.col("group_b"))
    return intra_group.select(*verdicts.columns, F.col("group_a").alias("merged_id"))


def find_conflict_free_groups(
    verdicts: DataFrame,
    verdicts_per_task: int = VERDICTS_PER_TASK,
    order: Sequence[str] = ENTITY_ORDER,
) -> DataFrame:
    """Build components by merging accepted pairs in `order`, skipping merges that would conflict.

    No group may contain both sides of a rejected pair or two entities with business numbers.
    Each connected component of accepted pairs is resolved independently. If one is too large for
    a task, its earliest accepted edges are applied and contracted until the rest fit, so the
    result does not depend on `verdicts_per_task`.
    """
    pending = verdicts.select(*_LINK_COLUMNS, F.struct(*order).alias("turn"))
    applied = []
    while True:
        safe_groups, conflicts = _split_by_conflict(pending)
        accepted_edges = conflicts.filter("accepted")
        oversized_groups = (
            accepted_edges.groupBy("merged_id")
            .count()
            .filter(F.col("count") > verdicts_per_task)
        )
        if oversized_groups.isEmpty():
            break
        queued_edges = lookup(
            accepted_edges, oversized_groups, "merged_id", "left_semi", row_id="turn"
        )
        earliest = queued_edges.orderBy("turn").limit(verdicts_per_task)
        batch = materialize(
            earliest.union(conflicts.filter("NOT accepted")).drop("merged_id")
        )
        merges = _resolve_conflicts(*_split_by_conflict(batch))
        applied += [safe_groups, merges]
        pending = _contract_edges(conflicts.drop("merged_id"), merges)
    resolved = _resolve_conflicts(safe_groups, conflicts)
    return (
        connected_components(union_by_name([resolved, *applied]))
        if applied
        else resolved
    )


def _split_by_conflict(verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the conflict-free accepted groups and the verdicts within the remaining groups."""
    groups = find_accepted_groups(verdicts)
    intra_group = materialize(filter_within_groups(verdicts, groups), "disputes")
    numbered_ids = [
        F.when(F.col(f"numbered_{side}"), F.col(f"entity_{side}")) for side in "ab"
    ]
    has_number_conflict = F.min(F.least(*numbered_ids)) < F.max(
        F.greatest(*numbered_ids)
    )
    is_unsafe = ~F.bool_and("accepted") | has_number_conflict
    group_flags = intra_group.groupBy("merged_id").agg(is_unsafe.alias("unsafe"))
    unsafe_groups = materialize(
        group_flags.filter("unsafe").select("merged_id"), "unsafe_groups"
    )
    safe_groups = lookup(
        groups, unsafe_groups.toDF("component"), "component", "left_anti", row_id="node"
    )
    return safe_groups, lookup(
        intra_group, unsafe_groups, "merged_id", "left_semi", row_id="turn"
    )


def _resolve_conflicts(safe_groups: DataFrame, conflicts: DataFrame) -> DataFrame:
    resolved = conflicts.groupBy("merged_id").applyInArrow(
        _resolve_conflict_group, "node long, component long"
    )
    return materialize(safe_groups.union(resolved), "settled")


def _resolve_conflict_group(dispute: pa.Table) -> pa.Table:
    """Resolve one conflict group, mapping each merged entity to its component's smallest id."""
    order = [(f"turn.{field.name}", "ascending") for field in dispute["turn"].type]
    sorted_table = dispute.flatten().sort_by(order, null_placement="at_start")
    verdicts = list(zip(*(sorted_table[name].to_pylist() for name in _LINK_COLUMNS)))
    entity_to_group = {}
    members = {}
    cannot_link = defaultdict(set)
    group_has_number = {}
    for a, b, numbered_a, numbered_b, accepted in verdicts:
        for entity, other, has_number in ((a, b, numbered_a), (b, a, numbered_b)):
            entity_to_group[entity], members[entity], group_has_number[entity] = (
                entity,
                {entity},
                has_number,
            )
            if not accepted:
                cannot_link[entity].add(other)

    for a, b, _, _, accepted in verdicts:
        small, large = sorted(
            (entity_to_group[a], entity_to_group[b]),
            key=lambda group: len(members[group]),
        )
        if (
            not accepted
            or small == large
            or (group_has_number[small] and group_has_number[large])
        ):
            continue
        if cannot_link[small].isdisjoint(members[large]):
            entity_to_group.update(dict.fromkeys(members[small], large))
            members[large] |= members.pop(small)
            cannot_link[large] |= cannot_link.pop(small)
            group_has_number[large] |= group_has_number[small]
    component_ids = {
        group: min(entities) for group, entities in members.items() if len(entities) > 1
    }
    merged = {
        entity: component_ids[group]
        for entity, group in entity_to_group.items()
        if group in component_ids
    }
    columns = [
        pa.array(values, pa.int64()) for values in (merged.keys(), merged.values())
    ]
    return pa.table(columns, ["node", "component"])


def _contract_edges(verdicts: DataFrame, merges: DataFrame) -> DataFrame:
    """Return the verdicts between merged groups, dropping accepted edges that no longer apply."""
    endpoints = [
        verdicts.selectExpr(f"entity_{s} AS node", f"numbered_{s} AS numbered")
        for s in "ab"
    ]
    nodes = materialize(
        label_components(union_by_name(endpoints).distinct(), "node", merges, "group")
    )
    groups = nodes.groupBy("group").agg(
        F.struct("group", F.bool_or("numbered")).alias("end")
    )
    node_groups = materialize(
        lookup(nodes, groups, "group", row_id="node").select("node", "end")
    )
    cross_group = (
        attach_pair_details(verdicts, node_groups)
        .filter("end_a != end_b")
        .groupBy(
            F.least("end_a", "end_b").alias("a"),
            F.greatest("end_a", "end_b").alias("b"),
        )
        .agg(F.bool_and("accepted"), F.min("turn"))
        .toDF("a", "b", "accepted", "turn")
        .select("a.*", "b.*", "accepted", "turn")
        .toDF("entity_a", "numbered_a", "entity_b", "numbered_b", "accepted", "turn")
    )
    return materialize(
        cross_group.filter("NOT (numbered_a AND numbered_b)"), "verdicts"
    )
