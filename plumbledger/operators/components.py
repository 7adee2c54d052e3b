"""Connected components by iterative graph contraction."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.operators.skew import lookup
from plumbledger.sources.workspace import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return (`node`, `component`) for each non-isolated node; `component` is the smallest member.

    `edges` holds undirected edges as two columns of non-null nodes. Each iteration hash-partitions
    the edges on both endpoints, which spreads high-degree nodes across partitions, and each task
    finds the components of its bounded partition. Nodes are then contracted into the
    representative with the lowest random priority value, which removes a constant fraction of
    them per iteration regardless of graph diameter (Bögeholz, Brand and Todor, 2020).
    """
    remaining = _deduplicate_edges(edges)
    contractions: list[DataFrame] = []
    while (num_tasks := math.ceil(remaining.count() / edges_per_task)) > 1:
        seed = len(contractions)
        star_edges = materialize(
            _merge_within_partitions(remaining, num_tasks, seed), "stars"
        )
        parent = F.min_by(
            "component", F.struct(F.xxhash64("component", F.lit(seed)), "component")
        )
        contraction = materialize(
            star_edges.groupBy("node").agg(parent.alias("parent")), "contraction"
        )
        contractions.append(contraction)
        remaining = _deduplicate_edges(
            star_edges.join(contraction, "node").select("component", "parent")
        )

    labels = materialize(_merge_within_partitions(remaining, 1, None), "components")
    if not contractions:
        return labels
    for contraction in reversed(contractions):
        parent_labels = labels.withColumnRenamed("node", "parent")
        joined_df = lookup(contraction, parent_labels, "parent", row_id="node")
        component = F.coalesce("component", "parent").alias("component")
        labels = materialize(joined_df.select("node", component), "components")
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("smallest"))
    labelled_df = lookup(labels, min_nodes, "component", row_id="node")
    return materialize(
        labelled_df.select("node", F.col("smallest").alias("component")), "components"
    )


def label_components(
    df: DataFrame,
    node_col: str,
    components: DataFrame,
    output_col: str,
    row_id: str | None = None,
) -> DataFrame:
    """Add the component of `node_col` as `output_col`; an isolated node is its own component."""
    labelled_df = lookup(
        df, components.toDF(node_col, output_col), node_col, row_id=row_id
    )
    return labelled_df.withColumn(output_col, F.coalesce(output_col, node_col))


def local_connected_components(
    a: np.ndarray, b: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's component, given in-memory edges `a`-`b`."""
    root = np.arange(num_nodes)
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return root


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").filter(F.col("a") != F.col("b"))
    canonical = non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical.distinct(), "links")


def _merge_within_partitions(
    edges: DataFrame, num_tasks: int, seed: int | None
) -> DataFrame:
    """Map each node to its component's representative within a partition.

    The representative is chosen by random priority, or is the smallest node if `seed` is None.
    """
    node_type = edges.schema["a"].dataType.simpleString()
    partitioned_df = (
        edges.repartition(num_tasks, "a", "b") if num_tasks > 1 else edges.coalesce(1)
    )
    if seed is not None:
        partitioned_df = partitioned_df.withColumns(
            {f"priority_{e}": F.xxhash64(e, F.lit(seed)) for e in "ab"}
        )
    return partitioned_df.mapInArrow(
        partial(_emit_star_edges, prioritised=seed is not None),
        f"node {node_type}, component {node_type}",
    )


def _emit_star_edges(
    batches: Iterator[pa.RecordBatch], prioritised: bool
) -> Iterator[pa.RecordBatch]:
    all_batches = list(batches)
    if not all_batches:
        return

    def concat_endpoints(prefix: str) -> pa.Array:
        return pa.concat_arrays(
            [batch[prefix + side] for side in "ab" for batch in all_batches]
        )

    endpoints = concat_endpoints("")
    nodes = pc.unique(
        endpoints.take(
            pc.sort_indices(concat_endpoints("priority_") if prioritised else endpoints)
        )
    )
    a, b = np.split(pc.index_in(endpoints, nodes).to_numpy(), 2)
    root = local_connected_components(a, b, len(nodes))
    yield pa.record_batch([nodes, nodes.take(root)], ["node", "component"])
