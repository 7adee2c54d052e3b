"""Streaming jobs match the batch results regardless of batching, arrival order and restarts."""

import random
from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from plumbledger.errors import DataQualityError, JoinIntegrityError
from plumbledger.plans.billing.sql import VENDOR_CURRENT_DIMENSION
from plumbledger.plans.costs.sql import COST_ENTRIES_CLEAN, COST_QUARANTINE
from plumbledger.sources.releases import Release
from plumbledger.streaming import billing, costs, labour, vendors
from plumbledger.streaming.feeds import Feed
from tests.support import models
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.support.exports import make_arrow_table, export, read_rows

NOON = datetime(2024, 3, 1, 12)


@pytest.fixture
def feed(spark, tmp_path) -> Feed:
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "output")
    return Feed(spark, inbox, output, files_per_batch=1, state_partitions=2)


@pytest.fixture
def arrive(tmp_path):
    """Return a helper that writes one Parquet file per list of rows to a table's inbox."""

    def write_files(table: str, *batches) -> None:
        folder = tmp_path / "inbox" / table
        folder.mkdir(parents=True, exist_ok=True)
        for rows in batches:
            name = f"{len(list(folder.iterdir()))}.parquet"
            pq.write_table(make_arrow_table(table, rows), folder / name)

    return write_files


def split_into_thirds(source: str, table: str) -> list[list[tuple]]:
    rows = read_rows(source, table)
    random.Random(1).shuffle(rows)
    return [rows[start::3] for start in range(3)]


@pytest.fixture(params=["before publishing", "after publishing"])
def crash_once(request, monkeypatch):
    """Fail the second micro-batch once, after writing its data files or also its manifest."""
    publish = Release.publish

    def failing_publish(release: Release) -> None:
        if release.report["last_batch"] != 1:
            return publish(release)
        if request.param == "after publishing":
            publish(release)
        monkeypatch.setattr(Release, "publish", publish)
        raise RuntimeError("crashed on purpose")

    monkeypatch.setattr(Release, "publish", failing_publish)


def run_with_crash_recovery(job, feed: Feed) -> Release:
    with pytest.raises(StreamingQueryException, match="crashed on purpose"):
        job(feed).awaitTermination()
    job(feed).awaitTermination()
    return feed.published()


def test_each_entry_is_routed_exactly_once(feed, arrive, awkward, crash_once):
    arrive("cost_entries", *split_into_thirds(awkward, "cost_entries"))
    release = run_with_crash_recovery(costs.clean_costs, feed)
    assert_matches_sql(release.read("clean_cost_entries"), COST_ENTRIES_CLEAN, awkward)
    assert_matches_sql(release.read("quarantine"), COST_QUARANTINE, awkward)


def test_late_entry_is_aggregated_by_event_date(feed, arrive, crash_once):
    later = NOON + timedelta(days=400)
    files = [
        [(1, 1, "", "", "5", NOON)],
        [(2, 1, "", "", "?", later)],
        [(3, 1, "", "", "?", NOON)],
    ]
    arrive("cost_entries", *files)
    release = run_with_crash_recovery(costs.monitor_daily_quality, feed)
    assert sorted(collect_rows(release.read(costs.DAILY_QUALITY))) == [
        (NOON.date(), 2, 1, 0.5, 5),
        (later.date(), 1, 1, 1.0, 0),
    ]
    assert len(list(Path(feed.output).glob("_checkpoint/state/0/[0-9]*"))) == 2
    assert feed.spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_feed_fails_to_start_when_checkpoint_is_missing(feed, arrive):
    arrive("cost_entries", [])
    release = feed.published()
    release.note(last_batch=4)
    release.publish()
    with pytest.raises(DataQualityError, match="_checkpoint is gone"):
        costs.clean_costs(feed)


def test_feed_reads_csv_files(spark, tmp_path):
    (tmp_path / "cost_entries").mkdir()
    (tmp_path / "cost_entries" / "1.csv").write_text(
        'entry_id,contract_id,qty,unit_price_raw,amount_raw,posted_at\n1,2,3,4,"(1,200)",\n'
    )
    feed = Feed(spark, str(tmp_path), str(tmp_path / "output"), "csv")
    costs.clean_costs(feed).awaitTermination()
    assert collect_rows(feed.published().read("clean_cost_entries")) == [
        (1, 2, 3, 4, -1200, 12)
    ]


def test_turnaround_uses_earliest_parseable_correction_within_thirty_days(feed, arrive):
    def after(**offset) -> datetime:
        return NOON + timedelta(**offset)

    batches = [
        (
            [(1, "?"), (2, "?")],
            [(10, 3, "3", after(days=30)), (11, 1, "9", after(days=9))],
        ),
        (
            [(3, "?"), (4, "4")],
            [(12, 1, "1", after(seconds=1.9)), (13, 1, "?", NOON)] * 2,
        ),
        (
            [],
            [
                (14, 2, "2", after(microseconds=-1)),
                (15, 2, "2", after(days=30, microseconds=1)),
            ],
        ),
    ]
    for entries, corrections in batches:
        arrive(
            "cost_entries",
            [(entry_id, 1, "", "", text, NOON) for entry_id, text in entries],
        )
        arrive("cost_corrections", corrections)
        costs.track_quarantine_turnaround(feed).awaitTermination()
    assert sorted(collect_rows(feed.published().read(costs.TURNAROUND))) == [
        (1, NOON, 12, 1, 1),
        (2, NOON, None, None, None),
        (3, NOON, 10, 3, 30 * 86400),
    ]


def test_resubmitted_report_replaces_earlier_version(spark, feed, arrive):
    monday = date(2024, 2, 26)
    later = NOON + timedelta(days=90)
    tuesday, holiday, thursday = (monday + timedelta(days=days) for days in (1, 2, 3))
    arrive(
        "daily_progress",
        [(1, "A", monday, 1.0, None, NOON), (2, "A", tuesday, 1.0, None, later)],
        [(3, "A", holiday, 1.0, None, NOON), (4, "A", None, 1.0, 8.0, NOON)],
        [(5, "A", monday, 1.0, 7.0, later), (6, "A", tuesday, 1.0, 9.0, NOON)],
        [(7, "A", thursday, 1.0, 0.5, NOON)],
    )
    labour.track_labour_status(
        feed, export(spark, "holidays", [(holiday,)])
    ).awaitTermination()
    release = feed.published()
    assert collect_rows(release.read(labour.WEEKLY_STATUS)) == [
        ("A", monday, 2, 1, 1, 7.5)
    ]
    assert collect_rows(
        release.read("undated_reports").select("report_id", "manhours")
    ) == [(4, 8)]


def test_current_vendors_ignore_arrival_order(feed, arrive, awkward):
    arrive("vendor_history", *split_into_thirds(awkward, "vendor_history"))
    billing.maintain_current_vendors(feed).awaitTermination()
    release = feed.published()
    expected = f"SELECT * EXCLUDE (revisions) FROM ({VENDOR_CURRENT_DIMENSION})"
    assert_matches_sql(release.read(billing.CURRENT_VENDORS), expected, awkward)
    unassigned = "SELECT DISTINCT * EXCLUDE (vendor_id) FROM vendor_history WHERE vendor_id IS NULL"
    assert_matches_sql(release.read(billing.UNASSIGNED_REVISIONS), unassigned, awkward)


def test_each_payment_is_written_once(spark, feed, arrive):
    contracts = export(spark, "contracts", [(1, 7), (2, 8)])
    history = export(spark, "vendor_history", [(1, 7, "x", "B"), (2, 7, "x", "A")])
    job = partial(billing.attach_vendor_to_payments, feed, history=history)
    first = (1, 1, 1, 5.0, NOON)
    second = (2, 2, 1, float("nan"), NOON)
    third = (3, None, 1, 5.0, NOON)
    for files in ([[second, second], []], [[first, second], [third, first]]):
        arrive("progress_payments", *files)
        job(contracts).awaitTermination()
    assert sorted(collect_rows(feed.published().read(billing.PAYMENTS))) == [
        (1, 1, 5, NOON, 7, "A", "matched"),
        (2, 2, None, NOON, 8, None, "no_vendor"),
        (3, None, 5, NOON, None, None, "no_contract"),
    ]
    with pytest.raises(JoinIntegrityError, match="contract_id"):
        job(contracts.union(contracts))


@pytest.mark.usefixtures("either_layout")
def test_streaming_review_queue_matches_full_recompute(feed, arrive, awkward):
    arrive("vendor_registry", *split_into_thirds(awkward, "vendor_registry"))
    vendors.maintain_review_queue(feed).awaitTermination()
    cluster_keys = {
        entity: row["cluster_key"] for entity, row in models.entities(awkward).items()
    }
    release = feed.published()
    assert_same_rows(
        release.read(vendors.ENTITIES).select("cluster_key").collect(),
        zip(cluster_keys.values()),
    )
    assert_same_rows(
        release.read("review_queue").collect(),
        [
            (cluster_keys[a], cluster_keys[b], score)
            for a, _, b, _, score in models.review_queue(awkward)
        ],
    )


@pytest.mark.usefixtures("either_layout")
def test_shared_business_number_removes_pair_from_review_queue(feed, arrive):
    # The names and business registration number are synthetic.
    batches = [
        ([(1, "가람건설"), (2, "가람건설 본사")], [("가람건설", "가람건설본사", 0.8)]),
        ([(3, "가람건설", "000-1"), (4, "가람건설본사", "000-1")], []),
    ]
    for records, expected_queue in batches:
        arrive("vendor_registry", records)
        vendors.maintain_review_queue(feed).awaitTermination()
        assert collect_rows(feed.published().read("review_queue")) == expected_queue
