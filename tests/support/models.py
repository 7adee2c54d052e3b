"""Brute-force Python reference implementations of the vendor jobs not expressible in SQL."""

from collections import Counter
from difflib import SequenceMatcher
from functools import cache
from itertools import combinations

from plumbledger.plans.vendors.sql import VENDOR_ENTITY_DIMENSION, VENDOR_RESOLVE
from tests.support.compare import run_sql
from tests.support.exports import read_rows


def find_all_similar_pairs(
    texts: dict[int, str], threshold: float
) -> dict[tuple[int, int], float]:
    """Return pair scores that meet `threshold`, pruning pairs with too little character overlap."""
    scores = {}
    char_sets = {key: set(text) for key, text in texts.items()}
    for a, b in combinations(sorted(texts), 2):
        unshared_count = len(char_sets[a] ^ char_sets[b])
        if unshared_count <= (1.001 - threshold) * (len(texts[a]) + len(texts[b])):
            score = SequenceMatcher(None, texts[a], texts[b]).ratio()
            if score >= threshold:
                scores[a, b] = score
    return scores


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def count_matching_pairs(values) -> int:
    return sum(size * (size - 1) // 2 for size in Counter(values).values())


def _query_records_by_id(query: str, source: str) -> dict[int, dict]:
    columns, rows = run_sql(query, source)
    return {row[0]: dict(zip(columns, row)) for row in sorted(rows)}


@cache
def resolved(source: str) -> dict[int, dict]:
    return _query_records_by_id(VENDOR_RESOLVE, source)


@cache
def entities(source: str) -> dict[int, dict]:
    return _query_records_by_id(VENDOR_ENTITY_DIMENSION, source)


@cache
def queue_scores(source: str) -> dict[tuple[int, int], float]:
    return find_all_similar_pairs(
        {i: row["norm_key"] for i, row in entities(source).items()}, 0.78
    )


def review_queue(source: str) -> list[tuple]:
    names = {entity: row["vendor_name"] for entity, row in entities(source).items()}
    return [
        (a, names[a], b, names[b], round(s, 3))
        for (a, b), s in queue_scores(source).items()
    ]


def raw_names(source: str) -> dict[int, str]:
    return {
        row[0]: row[1] or "" for row in sorted(read_rows(source, "vendor_registry"))
    }


def record_labels(source: str) -> dict[int, int]:
    rows = sorted(read_rows(source, "vendor_labels"))
    return {
        i: label for i, label in rows if label is not None and i in resolved(source)
    }


def entity_labels(source: str) -> dict[int, int]:
    labelled = reversed(record_labels(source).items())
    return {
        resolved(source)[record_id]["entity_id"]: label for record_id, label in labelled
    }


@cache
def fuzzy_clusters(source: str) -> dict[int, int]:
    names = raw_names(source)
    min_id_by_name = {name: record_id for record_id, name in reversed(names.items())}
    edges = find_all_similar_pairs(
        {record_id: name for name, record_id in min_id_by_name.items()}, 0.8
    )
    cluster_ids = find_connected_components(min_id_by_name.values(), edges)
    return {
        record_id: cluster_ids[min_id_by_name[name]]
        for record_id, name in names.items()
    }


def effective_decisions(source: str) -> list[tuple[int, int, bool]]:
    """Return the latest valid decision per record pair as (entity_a, entity_b, accepted).

    Pairs whose records resolve to the same entity are excluded.
    """
    records, latest_by_pair = resolved(source), {}
    decisions = sorted(
        read_rows(source, "review_decisions"), key=lambda row: (row[4], row[0])
    )
    for _, a, b, decision, _ in decisions:
        if (
            a in records
            and b in records
            and (decision or "").lower() in ("true", "false")
        ):
            latest_by_pair[min(a, b), max(a, b)] = decision.lower() == "true"
    entity_decisions = [
        (records[a]["entity_id"], records[b]["entity_id"], accepted)
        for (a, b), accepted in latest_by_pair.items()
    ]
    return [decision for decision in entity_decisions if decision[0] != decision[1]]


def merge_sequentially(
    entity_ids, decisions, ids_with_business_no: set[int]
) -> dict[int, int]:
    """Merge accepted pairs in order and map each entity to the smallest ID in its cluster.

    Skip merges that would combine a rejected pair or two entities with business numbers.
    """
    clusters = {entity: {entity} for entity in entity_ids}
    rejected = [{a, b} for a, b, accepted in decisions if not accepted]
    for a, b, accepted in decisions:
        merged = clusters[a] | clusters[b]
        if (
            accepted
            and len(merged & ids_with_business_no) < 2
            and not any(p <= merged for p in rejected)
        ):
            clusters.update(dict.fromkeys(merged, merged))
    return {entity: min(members) for entity, members in clusters.items()}


def assert_valid_merge(
    cluster_ids: dict[int, int], decisions, ids_with_business_no: set[int]
) -> None:
    """Assert that clusters are connected by accepted pairs, conflict-free and maximal."""
    accepted = [(a, b) for a, b, is_accepted in decisions if is_accepted]
    rejected = [(a, b) for a, b, is_accepted in decisions if not is_accepted]

    def is_conflict_free(*clusters: int) -> bool:
        members = {
            entity for entity, cluster in cluster_ids.items() if cluster in clusters
        }
        return len(members & ids_with_business_no) < 2 and not any(
            {a, b} <= members for a, b in rejected
        )

    assert (
        find_connected_components(
            cluster_ids,
            [(a, b) for a, b in accepted if cluster_ids[a] == cluster_ids[b]],
        )
        == cluster_ids
    )
    assert all(map(is_conflict_free, set(cluster_ids.values())))
    assert not any(
        is_conflict_free(cluster_ids[a], cluster_ids[b])
        for a, b in accepted
        if cluster_ids[a] != cluster_ids[b]
    )
