"""Accumulated vendor matching evidence, indexed so a merge reads only the rows it can affect.

Records, name keys and registration numbers are grouped into connected components using every edge
seen so far, including rejected matches and superseded review decisions. Components only grow and
no company spans more than one, so entity resolution can run on each independently.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.functions.names import name_key
from plumbledger.incremental.indexes import IndexedTable
from plumbledger.operators.components import connected_components
from plumbledger.operators.entities import normalize_records
from plumbledger.operators.frames import changed_rows, union_by_name
from plumbledger.operators.skew import lookup
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release, by_id_range, by_value
from plumbledger.sources.workspace import materialize

RECORDS = "master_records"
ALIASES = "master_aliases"
DECISIONS = "master_decisions"

# Node ids hash a record id, name key or registration number. A collision only merges components.
_COMPONENTS = IndexedTable(f"{RECORDS}.neighbourhoods", "node", ("component",))


class Evidence(NamedTuple):
    """Vendor registry records, aliases and review decisions."""

    records: DataFrame
    aliases: DataFrame
    decisions: DataFrame


def add_evidence(release: Release, incoming: Evidence) -> Evidence:
    """Upsert incoming evidence and return all evidence in the affected components."""
    if RECORDS in release:
        require_checks(
            "the stored master", {"has its neighbourhoods": _COMPONENTS.name in release}
        )
    release.partition(by_id_range("record_id"), RECORDS)
    release.partition(by_id_range("record_a"), DECISIONS)
    release.partition(by_value("alias_node"), ALIASES)
    name_cols = ["alias_name", "official_name"]
    keyed_aliases = incoming.aliases.select(*name_cols, *map(name_key, name_cols)).toDF(
        *name_cols, "a", "b"
    )
    alias_edges = keyed_aliases.filter("a != '' AND b != ''").select(
        *name_cols,
        _node_id("key", "a").alias("alias_node"),
        _node_id("key", "b").alias("official_node"),
    )
    distinct_decisions = incoming.decisions.distinct()
    records, aliases, decisions = run_concurrently(
        release.spark,
        lambda: release.upsert(RECORDS, incoming.records, ["record_id"]),
        lambda: release.upsert(
            ALIASES, alias_edges.distinct(), [*name_cols, "alias_node"]
        ),
        lambda: release.upsert(
            DECISIONS, distinct_decisions, ["decision_id", "record_a"]
        ),
    )
    nodes = _merge_components(release, records, aliases, decisions)

    def read_by_keys(table: str, key_col: str, keys: DataFrame) -> DataFrame:
        keys = keys.toDF(key_col).dropna()
        return lookup(release.read(table, touching=keys), keys, key_col, "left_semi")

    return Evidence(
        read_by_keys(RECORDS, "record_id", nodes.select("record_id")),
        read_by_keys(ALIASES, "alias_node", nodes.select("node")),
        read_by_keys(DECISIONS, "record_a", nodes.select("record_id")),
    )


def _merge_components(
    release: Release, records: DataFrame, aliases: DataFrame, decisions: DataFrame
) -> DataFrame:
    """Merge the components connected by the new rows and return all of their nodes."""
    record_node = _node_id("record", "record_id")
    number_node = F.when(
        F.col("business_no").isNotNull(), _node_id("number", "business_no")
    )
    edges = [
        normalize_records(records).select(
            record_node, F.explode(F.array(_node_id("key", "norm_key"), number_node))
        ),
        aliases.select("alias_node", "official_node"),
        decisions.select(
            _node_id("record", "record_a"), _node_id("record", "record_b")
        ),
    ]
    edges = materialize(
        union_by_name(df.toDF("a", "b") for df in edges).dropna(), "links"
    )
    record_nodes = records.select(record_node.alias("node"), "record_id")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()

    existing_nodes = record_nodes.withColumn("component", F.col("node")).limit(0)
    if _COMPONENTS.name in release:
        matched_nodes = _COMPONENTS.near(release, endpoints).join(
            endpoints, "node", "left_semi"
        )
        existing_nodes = materialize(
            _COMPONENTS.matching(release, matched_nodes.select("component")), "nodes"
        )
    components = connected_components(
        edges.union(existing_nodes.select("node", "component"))
    )
    record_ids = (
        record_nodes.union(existing_nodes.select(*record_nodes.columns))
        .dropna()
        .distinct()
    )
    nodes = materialize(components.join(record_ids, "node", "left"), "nodes")
    _COMPONENTS.upsert(release, changed_rows(nodes, existing_nodes))
    return nodes


def _node_id(node_type: str, column: str) -> Column:
    return F.xxhash64(F.lit(node_type), column)
