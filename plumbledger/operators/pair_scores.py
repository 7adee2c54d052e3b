"""Pairwise evaluation of record clusterings against ground-truth labels.

Pair counts are derived from cluster sizes, without enumerating the pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.numbers import count_unordered_pairs, total
from plumbledger.operators.frames import union_by_name, summary_table


def compute_pairwise_metrics(
    records: DataFrame,
    strategy_cols: Sequence[str],
    label_col: str,
    clusters_by_strategy: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return pairwise metrics for each `strategy`, a cluster assignment column of `records`.

    `clusters` counts the clusters across all records. Precision (the share of predicted pairs that
    are true) and recall (the share of true pairs that are predicted) cover only records with a
    non-null `label_col`, and default to 1 when there are no pairs to evaluate.

    Unlabelled records may be omitted if `clusters_by_strategy` maps each strategy to a DataFrame
    with one row per cluster. Those rows are only counted, without being shuffled.
    """
    clusters_by_strategy = clusters_by_strategy or {}
    contingency_table = (
        records.select(
            label_col, *(F.col(name).cast("string") for name in strategy_cols)
        )
        .unpivot(label_col, list(strategy_cols), "strategy", "cluster")
        .groupBy("strategy", "cluster", label_col)
        .agg(F.count(label_col).alias("labelled"))
    )
    labelled_count = F.sum("labelled")
    has_cluster = F.col("cluster").isNotNull()
    marginals = contingency_table.groupingSets(
        [["strategy", "cluster"], ["strategy", label_col]],
        "strategy",
        "cluster",
        label_col,
    ).agg(
        count_unordered_pairs(labelled_count).alias("pairs"),
        F.sum(count_unordered_pairs("labelled")).alias("agreed"),
    )
    # A placeholder row per strategy keeps it in the result when there are no records.
    strategies = summary_table(
        records.sparkSession, zip(strategy_cols), "strategy string"
    )
    counts_as_cluster = has_cluster & ~F.col("strategy").isin(
        list(clusters_by_strategy)
    )
    provided_clusters = (
        df.select(F.lit(name).alias("strategy"), F.lit(True).alias("is_group"))
        for name, df in clusters_by_strategy.items()
    )
    counts = (
        union_by_name(
            [
                marginals.withColumn("is_group", counts_as_cluster),
                strategies,
                *provided_clusters,
            ]
        )
        .groupBy("strategy")
        .agg(
            F.count_if("is_group").alias("clusters"),
            total(F.when(has_cluster, F.col("pairs")), "bigint").alias(
                "predicted_pairs"
            ),
            total(F.when(F.col(label_col).isNotNull(), F.col("pairs")), "bigint").alias(
                "true_pairs"
            ),
            total(F.when(has_cluster, F.col("agreed")), "bigint").alias("agreed_pairs"),
        )
    )
    denominators = {"pair_precision": "predicted_pairs", "pair_recall": "true_pairs"}
    return counts.withColumns(
        {
            name: F.coalesce(F.try_divide("agreed_pairs", denominator), F.lit(1.0))
            for name, denominator in denominators.items()
        }
    )
