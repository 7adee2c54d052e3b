"""Tests for scan counts and integrity checks in correction merges. All rows are synthetic."""

from datetime import datetime

import pytest

from plumbledger.errors import DataQualityError
from plumbledger.incremental.corrections import read_stored_entries, merge_corrections
from plumbledger.plans.costs.cleaning import CLEAN, QUARANTINE, publish_costs
from plumbledger.sources.releases import Release
from tests.support.compare import assert_same_rows
from tests.support.exports import export
from tests.support.scans import count_scanned_rows

NOW = datetime(2024, 1, 1)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")


def publish_cost_entries(spark, location, raw_amounts) -> None:
    entries_df = export(
        spark, "cost_entries", [(n, 9, "2", "3", text) for n, text in raw_amounts]
    )
    publish_costs(Release(spark, location), entries_df.coalesce(1))


def correct(spark, location, *corrections) -> Release:
    release = Release(spark, location)
    merge_corrections(
        release, export(spark, "cost_corrections", [(*row, NOW) for row in corrections])
    )
    return release


def test_updated_table_takes_three_scans_to_merge_and_two_to_read(
    spark, tmp_path, no_broadcast
):
    num_rows = 20_000
    publish_cost_entries(spark, tmp_path, [(n, str(n)) for n in range(num_rows)])
    correct(spark, tmp_path, (1, 5, "?"))
    assert (
        count_scanned_rows(spark, lambda: correct(spark, tmp_path, (2, 6, "1")))
        // num_rows
        == 3
    )
    assert (
        count_scanned_rows(spark, read_stored_entries(Release(spark, tmp_path)).collect)
        // num_rows
        == 2
    )


def test_null_duplicate_and_empty_corrections(spark, tmp_path, either_join):
    publish_cost_entries(spark, tmp_path, [(None, "1"), (0, "2"), (1, None)])
    corrections = [(7, None, "3"), (8, 0, None), (9, 1, "4"), (9, 1, "4")]
    assert correct(spark, tmp_path, *corrections).report == {"entries_rewritten": 2}
    release = correct(spark, tmp_path)
    assert release.report == {"entries_rewritten": 0}
    stored_df = read_stored_entries(release).select(
        "entry_id", "held_in", "correction_id", "moved"
    )
    expected = [
        (None, "clean", None, False),
        (0, "quarantine", 8, True),
        (1, "clean", 9, True),
    ]
    assert_same_rows(stored_df.collect(), expected)


@pytest.mark.parametrize("repeated", [700, None])
def test_rejects_duplicate_entry_even_without_matching_correction(
    spark, tmp_path, repeated
):
    publish_cost_entries(spark, tmp_path, [(1, "1"), (repeated, "2"), (repeated, "?")])
    with pytest.raises(DataQualityError, match="exactly one table"):
        correct(spark, tmp_path, (1, 1, "5"))
    assert Release(spark, tmp_path).version == 1


@pytest.mark.parametrize("table", [CLEAN, QUARANTINE])
def test_detects_deletion_of_wrong_entry(
    spark, tmp_path, no_broadcast, monkeypatch, table
):
    original_upsert = Release.upsert
    wrong_keys_df = spark.range(2, 3).toDF("entry_id")

    def faulty_upsert(release, name, rows, key, delete=None):
        return original_upsert(
            release, name, rows, key, wrong_keys_df if name == table else delete
        )

    publish_cost_entries(spark, tmp_path, [(1, "?"), (2, "2")])
    monkeypatch.setattr(Release, "upsert", faulty_upsert)
    with pytest.raises(DataQualityError, match="exactly one table"):
        correct(spark, tmp_path, (1, 1, "5"))


def test_row_counts_reconcile_when_merge_rewrites_one_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("plumbledger.sources.releases.CHANGE_SETS_BEFORE_REWRITE", 1)
    publish_cost_entries(spark, tmp_path, [(n, str(n)) for n in range(5000)])
    release = correct(spark, tmp_path, (1, 5, "?"))
    assert release.report == {"entries_rewritten": 1}
    assert [release._tables[name].upserts for name in (CLEAN, QUARANTINE)] == [1, 0]
    assert [release.read(name).count() for name in (CLEAN, QUARANTINE)] == [4999, 1]
