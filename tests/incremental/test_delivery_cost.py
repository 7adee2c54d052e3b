"""Tests that merging a small batch reads and writes only the affected partitions."""

from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import pytest

from plumbledger.incremental import (
    contract_view,
    corrections,
    labour,
    look_alikes,
    vendors,
)
from plumbledger.operators.entities import resolve_entities
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_tables
from tests.support import models
from tests.support.exports import export

NOW = datetime(2026, 6, 1)

# Maps each table to its merge function and a synthetic single-row batch.
CASES = {
    "clean_cost_entries": (
        corrections.merge_entries,
        {"cost_entries": [(5, 1, "1", "1", "9")]},
    ),
    "labour": (
        labour.merge_reports,
        {
            "daily_progress": [(-1, "new", date(2025, 3, 3), 1.0, 8.0, NOW)],
            "holidays": [],
        },
    ),
    "vendor_records": (
        vendors.merge_records,
        {"vendor_registry": [(-1, "가람솔 새이름")]},
    ),
    "contract_view": (
        contract_view.merge_contracts,
        {"contracts": [(-1, -7, 100)], "vendor_history": [(-1, -7, "가람솔")]},
    ),
}


def partitions(location: Path, table: str) -> set[Path]:
    return set(location.glob(f"{table}/*/_part=*"))


@contextmanager
def unreadable(folders):
    """Temporarily corrupt the Parquet files in `folders` so any job that reads them fails."""
    backups = {
        file: file.read_bytes()
        for folder in folders
        for file in folder.glob("*.parquet")
    }
    for file in backups:
        file.write_bytes(b"spoiled on purpose")
    yield
    for file, content in backups.items():
        file.write_bytes(content)


@pytest.mark.parametrize("table", CASES)
def test_unaffected_partitions_are_not_read_or_written(
    spark, awkward, tmp_path, small_partitions, monkeypatch, table
):
    merge, batch = CASES[table]
    batch_dfs = [export(spark, name, rows) for name, rows in batch.items()]
    merge(Release(spark, tmp_path), *read_tables(spark, awkward, *batch))
    merge(Release(spark, tmp_path), *(df.limit(0) for df in batch_dfs))
    monkeypatch.setattr("plumbledger.sources.releases.PARTITION_BYTES", 1 << 30)
    existing_partitions = partitions(tmp_path, table)
    rows_before = Release(spark, tmp_path).read(table).collect()
    assert len(existing_partitions) > 2

    dry_run_release = Release(spark, tmp_path)
    dry_run_release.publish = lambda: None
    merge(dry_run_release, *batch_dfs)
    [affected_partition] = {
        folder.name for folder in partitions(tmp_path, table) - existing_partitions
    }
    with unreadable(
        folder for folder in existing_partitions if folder.name != affected_partition
    ):
        merge(Release(spark, tmp_path), *batch_dfs)

    rows_after = Release(spark, tmp_path).read(table).collect()
    assert (
        len(set(rows_after) - set(rows_before))
        == 1
        >= len(set(rows_before) - set(rows_after))
    )


def test_candidate_lookup_keeps_matches_and_prunes_most_entities(
    spark, sample, small_partitions
):
    entities_df = resolve_entities(
        *read_tables(spark, sample, "vendor_registry")
    ).entities
    release = Release(spark)
    release.write(look_alikes.ENTITIES, entities_df)
    pairs = list(models.queue_scores(sample))
    for entity_id in pairs[0]:
        candidates = look_alikes.find_candidate_entities(
            release, entities_df.filter(f"entity_id = {entity_id}")
        ).collect()
        expected_ids = {
            member_id for pair in pairs if entity_id in pair for member_id in pair
        }
        assert expected_ids <= {row.entity_id for row in candidates}
        assert len(candidates) < 0.1 * entities_df.count()
