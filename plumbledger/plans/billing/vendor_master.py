"""Build join-safe dimensions from the effective-dated vendor master."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.operators.dimensions import (
    build_current_dimension,
    latest_non_null,
    build_validity_periods,
)
from plumbledger.operators.joins import require_unique
from plumbledger.sources.tables import read_table
from plumbledger.sources.workspace import materialize

log = logging.getLogger(__name__)

VENDOR_ATTRIBUTES = ("vendor_name", "grade", "effective_from")
REVISION_ORDER = {"effective": "effective_from", "tie_break": "revision_id"}


def current_vendors(history: DataFrame) -> DataFrame:
    """Return one row per vendor with its latest name, grade and effective date."""
    return build_current_dimension(history, "vendor_id", **REVISION_ORDER)


def build_vendor_state(history: DataFrame) -> DataFrame:
    """Return each vendor's latest non-null attribute values with their ordering keys.

    States can be merged by taking the `max` of each attribute.
    """
    latest_values = (
        latest_non_null(name, **REVISION_ORDER).alias(name)
        for name in VENDOR_ATTRIBUTES
    )
    return history.dropna(subset=["vendor_id"]).groupBy("vendor_id").agg(*latest_values)


def get_vendors_from_state(state: DataFrame) -> DataFrame:
    """Extract the rows `current_vendors` would return from a `build_vendor_state` result."""
    return state.select(
        "vendor_id", *(F.col(c)["value"].alias(c) for c in VENDOR_ATTRIBUTES)
    )


def vendor_current_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the vendor master to one current row per vendor to prevent join fan-out."""
    history = read_table(spark, source, "vendor_history")
    revision_counts = history.groupBy("vendor_id").agg(
        F.count_distinct("revision_id").alias("revisions")
    )
    dimension = materialize(
        current_vendors(history).join(revision_counts, "vendor_id"), "vendors"
    )
    require_unique(dimension, "vendor_id")
    null_key_count = history.filter(F.col("vendor_id").isNull()).count()
    log.info("left out %d history rows without a vendor_id", null_key_count)
    return dimension


def vendor_validity_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Build contiguous, non-overlapping validity periods (SCD Type 2) per vendor for audits."""
    history = read_table(spark, source, "vendor_history")
    invalid_revisions = history.filter(
        F.col("vendor_id").isNull() | F.col("effective_from").isNull()
    )
    log.info(
        "left out %d revisions without a vendor_id or date",
        invalid_revisions.distinct().count(),
    )
    return build_validity_periods(history, "vendor_id", **REVISION_ORDER)


def vendor_revision_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find revisions sharing a vendor and effective date, where only load order breaks the tie."""
    return (
        read_table(spark, source, "vendor_history")
        .dropna(subset=["vendor_id"])
        .groupBy("vendor_id", "effective_from")
        .agg(
            F.count_distinct("revision_id").alias("revisions"),
            F.max("revision_id").alias("winning_revision_id"),
            F.count_distinct("vendor_name").alias("distinct_names"),
            F.count_distinct("grade").alias("distinct_grades"),
        )
        .filter(F.col("revisions") > 1)
        .withColumn("disagree", F.greatest("distinct_names", "distinct_grades") > 1)
    )
