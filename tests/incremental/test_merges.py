"""Tests that merges match a full build regardless of how input is batched, ordered or replayed."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from plumbledger.errors import JoinIntegrityError
from plumbledger.incremental import contract_view, corrections, labour, vendors
from plumbledger.operators.imputation import clean_reports, get_latest_reports
from plumbledger.plans.billing.sql import CONTRACT_VIEW_BUILD
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_table, read_tables
from tests.support import models
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.exports import export

EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)


def split_into_deliveries(df):
    """Split rows by hash into three batches and return them out of order, repeating the first."""
    bucket = F.pmod(F.xxhash64(df.columns[0]), F.lit(3))
    return [df.filter(bucket == index) for index in (2, 0, 2, 1)]


def test_corrections_move_entries_between_clean_and_quarantine(spark, tmp_path):
    raw_amounts = {1: "TBD", 2: "100", 3: "100", 4: "N/A", 5: "7"}
    entries_df = export(
        spark,
        "cost_entries",
        [(n, 9, "2", "3", text, EARLY) for n, text in raw_amounts.items()],
    )
    first_batch = [
        (10, 1, "₩50", LATE),
        (11, 2, None, EARLY),
        (12, 3, "?", EARLY),
        (13, 99, "1", EARLY),
    ]
    second_batch = [
        (9, 1, "older", EARLY),
        (14, 3, "(8)", EARLY),
        (14, 3, "(8)", EARLY),
    ]

    corrections.merge_entries(Release(spark, tmp_path), entries_df)
    for batch in (first_batch, second_batch, first_batch):
        corrections.merge_corrections(
            Release(spark, tmp_path), export(spark, "cost_corrections", batch)
        )

    release = Release(spark, tmp_path)
    stored_df = corrections.read_stored_entries(release).orderBy("entry_id")
    assert collect_rows(
        stored_df.select("held_in", "amount", "amount_raw", "correction_id", "moved")
    ) == [
        ("clean", 50, None, 10, True),
        ("quarantine", None, "", 11, True),
        ("clean", -8, None, 14, False),
        ("quarantine", None, "N/A", None, False),
        ("clean", 7, None, None, False),
    ]
    assert {row.line_total for row in stored_df.collect()} == {6}
    assert collect_rows(release.read(corrections.UNKNOWN_CORRECTIONS)) == [
        first_batch[-1]
    ]


def test_labour_imputation_uses_final_medians(spark, awkward, tmp_path):
    reports_df, holidays_df = read_tables(spark, awkward, "daily_progress", "holidays")
    for batch_df in split_into_deliveries(reports_df):
        labour.merge_reports(Release(spark, tmp_path), batch_df, holidays_df)

    release = Release(spark, tmp_path)
    expected_df = clean_reports(get_latest_reports(reports_df), holidays_df)
    assert_same_rows(release.read("labour").collect(), expected_df.collect())
    undated_df = reports_df.filter("work_date IS NULL")
    assert_same_rows(
        release.read(labour.UNDATED_REPORTS).collect(), undated_df.collect()
    )


def test_clusters_match_full_entity_resolution(spark, awkward, tmp_path):
    for batch_df in split_into_deliveries(
        read_table(spark, awkward, "vendor_registry")
    ):
        vendors.merge_records(Release(spark, tmp_path), batch_df)
    stored_df = (
        Release(spark, tmp_path)
        .read("vendor_records")
        .select("record_id", "cluster_key")
    )
    expected = [
        (record_id, row["cluster_key"])
        for record_id, row in models.resolved(awkward).items()
    ]
    assert_same_rows(stored_df.collect(), expected)


def test_entity_ids_are_stable_and_never_reused(spark, tmp_path):
    # Fictional names and registration number.
    for records in (
        [(5, "가람"), (6, "누리")],
        [(1, "도담"), (2, "(주)누리", "000-1"), (3, "가람")],
    ):
        vendors.merge_records(
            Release(spark, tmp_path), export(spark, "vendor_registry", records)
        )
    changes_df = vendors.diff_vendor_records(
        Release(spark, tmp_path, version=1), Release(spark, tmp_path)
    )
    assert sorted(collect_rows(changes_df)) == [
        (1, "도담", 3, None, "new"),
        (2, "BRN:000-1", 4, None, "new"),
        (3, "가람", 1, None, "new"),
        (5, "가람", 1, 1, "same"),
        (6, "BRN:000-1", 4, 2, "moved"),
    ]


def test_contract_view_matches_full_build(spark, awkward, tmp_path):
    contracts_df, history_df = read_tables(
        spark, awkward, "contracts", "vendor_history"
    )
    for batch_dfs in zip(
        split_into_deliveries(contracts_df), split_into_deliveries(history_df)
    ):
        contract_view.merge_contracts(Release(spark, tmp_path), *batch_dfs)
    assert_matches_sql(
        Release(spark, tmp_path).read("contract_view"), CONTRACT_VIEW_BUILD, awkward
    )


def test_late_vendor_matches_orphan_contracts_and_invalid_batch_is_not_applied(
    spark, tmp_path
):
    def merge(contracts, revisions):
        tables = export(spark, "contracts", contracts), export(
            spark, "vendor_history", revisions
        )
        contract_view.merge_contracts(Release(spark, tmp_path), *tables)

    merge([(1, 7, 100), (2, 8, 100)], [])
    merge([(3, 7, 100)], [(1, 7)])
    with pytest.raises(JoinIntegrityError):
        merge([(4, 7, 100), (4, 7, 200)], [(2, 8, "too late")])

    changes_df = contract_view.diff_contract_views(
        Release(spark, tmp_path, version=1), Release(spark, tmp_path)
    )
    assert sorted(
        collect_rows(changes_df.select("contract_id", "unmatched", "change_kind"))
    ) == [
        (1, False, "updated"),
        (2, True, "unchanged"),
        (3, False, "inserted"),
    ]
