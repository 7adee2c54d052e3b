"""Single-linkage clustering of similar texts.

Entity resolution deliberately avoids this automatic fuzzy merge. It is kept as a baseline so that
its false merges can be measured on current data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.text import null_to_empty
from plumbledger.operators.components import connected_components, label_components
from plumbledger.operators.similarity_join import SimilarityJoin
from plumbledger.sources.workspace import materialize

# Names at least this similar are merged transitively into one cluster.
FUZZY_THRESHOLD = 0.80


def fuzzy_clusters(
    records: DataFrame, id_col: str, text_col: str, threshold: float = FUZZY_THRESHOLD
) -> DataFrame:
    """Return one row per distinct text with its minimum `id`, `records` count and `cluster_id`.

    Texts are deduplicated before comparison. `cluster_id` is the smallest id in the cluster.
    """
    distinct_df = materialize(
        records.groupBy(null_to_empty(text_col).alias("text")).agg(
            F.min(id_col).alias("id"), F.count("*").alias("records")
        ),
        "distinct_texts",
    )
    edges = SimilarityJoin(distinct_df, threshold).links()
    return label_components(
        distinct_df, "id", connected_components(edges), "cluster_id"
    )
