"""Type coercion for cost entries. Entries that cannot be repaired are quarantined, not dropped.

Only an invalid amount quarantines an entry. An invalid quantity or price becomes null.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.money import line_total, parse_money, rejection_reason
from plumbledger.functions.numbers import plain_number, quantity
from plumbledger.functions.text import null_to_empty
from plumbledger.operators.frames import latest_per_key, with_column_no_inline

CLEAN_COLUMNS = ("entry_id", "contract_id", "qty", "unit_price", "amount", "line_total")
QUARANTINE_COLUMNS = ("entry_id", "amount_raw", "reason")


class CoercedEntries(NamedTuple):
    """Clean and quarantined entries. Each input entry appears in exactly one of the two."""

    clean: DataFrame
    quarantine: DataFrame


def with_amount(entries: DataFrame) -> DataFrame:
    """Add `amount`, parsed from `amount_raw`, or null if parsing fails."""
    return with_column_no_inline(entries, "amount", parse_money("amount_raw"))


def with_line_total(entries: DataFrame) -> DataFrame:
    """Parse `qty` as a number, and add `unit_price` and `line_total`."""
    typed_df = with_column_no_inline(entries, "qty", quantity("qty"))
    typed_df = with_column_no_inline(
        typed_df, "unit_price", plain_number("unit_price_raw")
    )
    return typed_df.withColumn(
        "line_total", line_total(F.col("unit_price"), F.col("qty"))
    )


def filter_parsed_amounts(parsed_df: DataFrame) -> DataFrame:
    """Filter the output of `with_amount` to rows with a non-null amount."""
    return parsed_df.filter(F.col("amount").isNotNull())


def with_quarantine_reason(parsed_df: DataFrame) -> DataFrame:
    """Add a rejection `reason` where `amount` is null; a null `amount_raw` becomes empty."""
    reason = F.when(F.col("amount").isNull(), rejection_reason("amount_raw"))
    return parsed_df.withColumns(
        {"amount_raw": null_to_empty("amount_raw"), "reason": reason}
    )


def quarantined(parsed_df: DataFrame) -> DataFrame:
    """Return the rows `with_amount` could not parse, with the raw text and rejection reason."""
    return (
        with_quarantine_reason(parsed_df)
        .filter(F.col("amount").isNull())
        .select(*QUARANTINE_COLUMNS)
    )


def get_latest_corrections(corrections: DataFrame) -> DataFrame:
    """Return the latest correction for each entry, breaking ties by highest `correction_id`."""
    return latest_per_key(corrections, ["entry_id"], ["corrected_at", "correction_id"])


def coerce_entries(entries: DataFrame) -> CoercedEntries:
    """Split raw cost entries into typed and quarantined rows. Typed rows retain all columns."""
    parsed_df = with_amount(entries)
    return CoercedEntries(
        with_line_total(filter_parsed_amounts(parsed_df)), quarantined(parsed_df)
    )
