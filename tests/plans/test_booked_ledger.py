"""Tests for joining bookings to entries without materialising them. All rows are synthetic."""

from decimal import Decimal

import pytest

from plumbledger.errors import JoinIntegrityError
from plumbledger.plans.ledger.differences import booked_ledger_publish
from tests.support.compare import assert_same_rows
from tests.support.exports import write_exports
from tests.support.scans import count_scanned_rows

pytestmark = pytest.mark.usefixtures("no_broadcast")


def write_ledger_exports(output_dir, bookings, vendor_records) -> str:
    entries = [(n, 1, "1", "1", "5") for n in (None, 1, 2)] + [(3, 1, "1", "1", None)]
    return write_exports(
        output_dir,
        cost_entries=entries,
        cost_bookings=bookings,
        vendor_registry=vendor_records,
    )


def test_bookings_are_scanned_three_times(spark, tmp_path):
    num_rows = 5000
    source = write_ledger_exports(
        tmp_path, [(n, n % 2) for n in range(num_rows)], [(0, "a"), (1, "b")]
    )
    assert (
        count_scanned_rows(spark, lambda: booked_ledger_publish(spark, source))
        // num_rows
        == 3
    )


@pytest.mark.parametrize("harmless", [[], [(1, 99), (1, None)]])
def test_allows_null_ids_and_duplicate_bookings_without_vendor_match(
    spark, tmp_path, harmless
):
    bookings = [(None, 1), (1, 1), (2, None), (3, 1), *harmless]
    ledger_df = booked_ledger_publish(
        spark, write_ledger_exports(tmp_path, bookings, [(1, "a"), (None, "b")])
    )
    expected_vendors = {None: None, 1: "a", 2: None}
    assert_same_rows(
        ledger_df.collect(),
        [(n, Decimal("5.0000"), key) for n, key in expected_vendors.items()],
    )


@pytest.mark.parametrize(
    ("bookings", "records"),
    [([(70, 1), (70, 1)], [(1, "a")]), ([(70, 1)], [(1, "a"), (1, "b")])],
)
def test_rejects_multiple_vendor_matches_even_for_unknown_entry(
    spark, tmp_path, bookings, records
):
    with pytest.raises(JoinIntegrityError, match="entry_id"):
        booked_ledger_publish(spark, write_ledger_exports(tmp_path, bookings, records))
