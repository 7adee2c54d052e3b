"""Map cost entries to the vendor records they were booked against."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plumbledger.operators.joins import require_unique
from plumbledger.operators.keys import count_ids
from plumbledger.operators.skew import is_broadcastable, lookup
from plumbledger.sources.workspace import materialize


def build_booking_lookup(bookings: DataFrame, records: DataFrame) -> DataFrame:
    """Map each `entry_id` booked against one of `records` to its columns, excluding `record_id`.

    Raises if an entry would have multiple rows, so joining to the result cannot fan out. The
    lookup is materialized only if it may be small enough to broadcast or if either input has
    duplicate IDs, which is the only way an entry can have multiple rows. Otherwise it is evaluated
    lazily in the downstream query.
    """
    records = materialize(records)
    lookup_df = lookup(bookings, records, "record_id", "inner", row_id="entry_id").drop(
        "record_id"
    )
    if is_broadcastable(bookings) or _has_duplicate_ids(bookings, records):
        lookup_df = materialize(lookup_df, "booked")
        require_unique(lookup_df, "entry_id")
    return lookup_df


def _has_duplicate_ids(bookings: DataFrame, records: DataFrame) -> bool:
    entry_ids = bookings.selectExpr("entry_id AS id", "true AS is_entry")
    ids = entry_ids.union(records.selectExpr("record_id", "false"))
    return any(row.surplus for row in count_ids(ids, "id", "is_entry").collect())
