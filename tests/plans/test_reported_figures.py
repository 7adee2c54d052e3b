"""Tests for the metrics that jobs log in addition to the rows they return."""

from plumbledger.plans.billing import vendor_master
from plumbledger.plans.costs import profiles
from plumbledger.plans.costs.sql import AMOUNT_FORMAT_TOP
from tests.support.compare import run_sql
from tests.support.exports import read_rows, write_exports


def test_logs_count_of_history_rows_missing_vendor_id(spark, awkward, reported):
    vendor_master.vendor_current_dimension(spark, awkward)
    null_key_rows = [
        row for row in read_rows(awkward, "vendor_history") if row[1] is None
    ]
    assert reported("without a vendor_id") == (len(null_key_rows),) != (0,)


def test_logs_count_of_revisions_missing_vendor_id_or_date(spark, awkward, reported):
    vendor_master.vendor_validity_intervals(spark, awkward)
    incomplete = {
        row for row in read_rows(awkward, "vendor_history") if None in (row[1], row[4])
    }
    assert reported("without a vendor_id or date") == (len(incomplete),) != (0,)


def test_logs_most_common_amount_formats(spark, awkward, reported):
    profiles.cost_coercion_profile(spark, awkward)
    expected = [row[1:] for row in sorted(run_sql(AMOUNT_FORMAT_TOP, awkward)[1])]
    assert list(reported("commonest amount formats").items()) == expected


def test_logs_whether_repaired_total_matches_audited_total(spark, tmp_path, reported):
    entries = [(1, 1, "1", "1", "₩1,200"), (2, 1, "1", "1", "1,5")]
    audits = [(1, 1200, "True"), (2, 2, "True")]
    profiles.cost_parse_accuracy(
        spark, write_exports(tmp_path, cost_entries=entries, cost_audits=audits)
    )
    assert reported("equals the true total") == (False, True)
