"""Detect rows with a non-unique `doc_id`: duplicate rows, id collisions and null ids."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from plumbledger.operators.skew import lookup
from plumbledger.sources.workspace import materialize


def find_duplicate_ids(docs: DataFrame) -> DataFrame | None:
    """Return each `doc_id` (including null) that occurs more than once, or None if none does."""
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    materialized_ids = materialize(duplicate_ids, "shared_ids")
    return None if materialized_ids.isEmpty() else materialized_ids


def split_by_duplicate_ids(
    df: DataFrame, duplicate_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with a unique id and rows whose id is in `duplicate_ids`."""
    join_duplicate_ids = partial(lookup, df, duplicate_ids, "doc_id", match_nulls=True)
    return join_duplicate_ids("left_anti"), join_duplicate_ids("left_semi")
