"""Tests for incremental merges into batch job output, with one or multiple partitions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from plumbledger.errors import DataQualityError
from plumbledger.incremental import contract_view, corrections, labour, vendors
from plumbledger.operators.imputation import clean_reports, get_latest_reports
from plumbledger.plans.billing import views
from plumbledger.plans.billing.sql import CONTRACT_VIEW_BUILD, ORPHAN_VENDOR_EXPOSURE
from plumbledger.plans.costs.cleaning import CLEAN, QUARANTINE, cost_entries_clean
from plumbledger.plans.labour.cleaning import LABOUR, labour_clean
from plumbledger.plans.ledger.publish import cost_ledger_publish
from plumbledger.plans.vendors.resolution import (
    REVIEW_QUEUE,
    VENDOR_RECORDS,
    vendor_resolve,
)
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_tables
from tests.support import models
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.exports import export, write_exports

TABLES = make_edge_case_tables()
EARLY = datetime(2024, 1, 1)
LATE = datetime(2024, 2, 1)


@pytest.fixture
def output(either_layout, tmp_path) -> str:
    return str(tmp_path / "output")


def test_cost_merges_preserve_all_entries_and_corrections(spark, tmp_path, output):
    def make_entries(raw_amounts: dict) -> list[tuple]:
        return [(n, 9, "2", "3", text, EARLY) for n, text in raw_amounts.items()]

    source = write_exports(
        tmp_path, cost_entries=make_entries({1: "TBD", 20: "100", 30: "5"})
    )
    cost_entries_clean(spark, source, output)
    correction_rows = [
        (10, 1, "₩50", LATE),
        (11, 40, "old", EARLY),
        (12, 40, "8", LATE),
        (13, 99, "1", LATE),
    ]
    corrections.merge_corrections(
        Release(spark, output), export(spark, "cost_corrections", correction_rows)
    )
    batch_df = export(
        spark, "cost_entries", make_entries({1: "TBD", 30: "?", 40: "N/A", 50: "7"})
    )
    for _ in range(2):
        corrections.merge_entries(Release(spark, output), batch_df)

    release = Release(spark, output)
    assert sorted(collect_rows(release.read(CLEAN))) == [
        (n, 9, 2, 3, amount, 6) for n, amount in {1: 50, 20: 100, 40: 8, 50: 7}.items()
    ]
    assert collect_rows(release.read(QUARANTINE)) == [(30, "?", "amount not parseable")]
    assert (
        collect_rows(release.read(corrections.UNKNOWN_CORRECTIONS))
        == correction_rows[-1:]
    )
    moved_df = (
        corrections.read_stored_entries(release)
        .filter("moved")
        .select("entry_id", "correction_id")
    )
    assert sorted(collect_rows(moved_df)) == [(1, 10), (40, 12)]


def test_reports_merge_into_cleaned_labour(spark, tmp_path, output):
    reports = [row for row in TABLES["daily_progress"] if row[1] != "never reports"]
    late_reports = [row for row in reports if row[1] == "B" and row[0] % 2]
    initial_reports = [row for row in reports if row not in late_reports]
    source = write_exports(
        tmp_path, daily_progress=initial_reports, holidays=TABLES["holidays"]
    )
    labour_clean(spark, source, output, strict=True)
    holidays_df = export(spark, "holidays", TABLES["holidays"])
    for batch in (late_reports[:5], late_reports[5:]):
        batch = export(spark, "daily_progress", batch)
        labour.merge_reports(Release(spark, output), batch, holidays_df)

    release = Release(spark, output)
    expected_df = clean_reports(
        get_latest_reports(export(spark, "daily_progress", reports)), holidays_df
    )
    assert_same_rows(release.read(LABOUR).collect(), expected_df.collect())
    assert release.read(labour.UNDATED_REPORTS).count() == sum(
        row[2] is None for row in reports
    )


def test_records_merge_into_resolved_vendors(spark, awkward, tmp_path, output):
    records = TABLES["vendor_registry"]
    vendor_resolve(spark, write_exports(tmp_path, vendor_registry=records[:60]), output)
    for batch in (records[60:100], records[90:]):
        vendors.merge_records(
            Release(spark, output), export(spark, "vendor_registry", batch)
        )

    first_release = Release(spark, output, version=1)
    latest_release = Release(spark, output)
    expected = [
        (record_id, row["cluster_key"])
        for record_id, row in models.resolved(awkward).items()
    ]
    stored_df = latest_release.read(VENDOR_RECORDS).select("record_id", "cluster_key")
    assert_same_rows(stored_df.collect(), expected)
    key_id_pairs = {
        (row.cluster_key, row.entity_id)
        for release in (first_release, latest_release)
        for row in release.read(VENDOR_RECORDS).collect()
    }
    assert (
        len(key_id_pairs)
        == len(dict(key_id_pairs))
        == len(set(dict(key_id_pairs).values()))
    )
    assert REVIEW_QUEUE in first_release and REVIEW_QUEUE not in latest_release


def test_contracts_and_revisions_merge_into_existing_view(
    spark, awkward, tmp_path, output
):
    contracts = TABLES["contracts"]
    history = TABLES["vendor_history"]
    contracts_with_error = [
        *contracts[:20],
        (contracts[-1][0], 777, 5, date(2024, 1, 1)),
    ]
    source = write_exports(
        tmp_path, contracts=contracts_with_error, vendor_history=history[:30]
    )
    views.contract_view_build(spark, source, output)
    for contract_batch, history_batch in (
        (contracts[20:], history[30:35]),
        ([], history[35:]),
    ):
        tables = export(spark, "contracts", contract_batch), export(
            spark, "vendor_history", history_batch
        )
        contract_view.merge_contracts(Release(spark, output), *tables)

    release = Release(spark, output)
    view_df = release.read(views.CONTRACT_VIEW)
    assert_matches_sql(view_df, CONTRACT_VIEW_BUILD, awkward)
    assert_matches_sql(
        release.read(views.UNMATCHED_VENDORS), ORPHAN_VENDOR_EXPOSURE, awkward
    )
    assert (
        release.report["unmatched_rows"] == view_df.filter(F.col("unmatched")).count()
    )


def test_rejects_tables_without_merge_state(spark, awkward, tmp_path):
    cost_entries_clean(spark, awkward, str(tmp_path))
    cost_ledger_publish(spark, awkward, str(tmp_path))
    release = Release(spark, tmp_path)
    with pytest.raises(DataQualityError, match="published by cost typing"):
        corrections.merge_entries(release, *read_tables(spark, awkward, "cost_entries"))
    release.write(views.CONTRACT_VIEW, views.contract_view_build(spark, awkward))
    tables = read_tables(spark, awkward, "contracts", "vendor_history")
    with pytest.raises(DataQualityError, match="vendors' state"):
        contract_view.merge_contracts(release, *tables)
