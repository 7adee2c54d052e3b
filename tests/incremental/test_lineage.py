"""Tests for vendor master lineage. All company names and registration numbers are fictional."""

import random
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from plumbledger.incremental import lineage
from plumbledger.operators.frames import summary_table
from plumbledger.sources.releases import Release
from tests.support.compare import assert_same_rows
from tests.support.exports import export


def merge(spark, location, records=(), aliases=(), decisions=(), facts=()) -> Release:
    fact_rows = [
        (entry_id, record_id, Decimal(amount)) for entry_id, record_id, amount in facts
    ]
    lineage.merge_delivery(
        Release(spark, location),
        export(spark, "vendor_registry", records),
        export(spark, "vendor_aliases", aliases),
        export(spark, "review_decisions", decisions),
        summary_table(
            spark, fact_rows, "entry_id long, record_id long, amount decimal(20,4)"
        ),
    )
    return Release(spark, location)


def companies(release: Release) -> dict[int, frozenset]:
    members = release.read(lineage.MEMBERSHIP).collect()
    return {
        master_id: frozenset(
            row.record_id for row in members if row.master_id == master_id
        )
        for master_id in {row.master_id for row in members}
    }


@pytest.fixture
def deliver(spark, tmp_path):
    def merge_batch(**batch):
        release = merge(spark, tmp_path, **batch)
        events_df = release.read(lineage.EVENTS).filter(f"delivery = {release.version}")
        master_ids_df = (
            release.read(lineage.FACTS).orderBy("entry_id").select("master_id")
        )
        return events_df.drop("delivery").collect(), [
            row.master_id for row in master_ids_df.collect()
        ]

    return merge_batch


def test_merges_and_splits_log_events_and_reassign_facts(deliver, small_partitions):
    first_batch = {
        "records": [
            (1, "가람건설"),
            (2, "Garam E&C"),
            (3, "누리전기"),
            (4, "누리전기 본사"),
        ],
        "decisions": [(1, 3, 4, "True")],
        "facts": [(10, 1, 100), (11, 2, 20), (12, 4, 3), (13, 5, 7)],
    }
    events, master_ids = deliver(**first_batch)
    assert master_ids == [1, 2, 3, None]
    assert_same_rows(
        events,
        [("created", None, n, size, 0, 0) for n, size in ((1, 1), (2, 1), (3, 2))],
    )

    events, master_ids = deliver(
        records=[(5, "(주)가람건설", "000-1")],
        aliases=[("GARAM E and C", "가람건설")],
        decisions=[(2, 4, 3, "False")],
    )
    assert master_ids == [1, 1, 4, 1]
    assert_same_rows(
        events,
        [
            ("merged", 2, 1, 1, 1, 20),
            ("split", 3, 4, 1, 1, 3),
            ("joined", None, 1, 1, 1, 7),
        ],
    )

    assert deliver(**first_batch) == ([], [1, 1, 4, 1])


def test_merge_and_split_in_same_batch_logs_both_events(deliver):
    deliver(
        records=[(1, "가람"), (2, "누리"), (3, "도담")], decisions=[(1, 2, 3, "True")]
    )
    events, _ = deliver(aliases=[("누리", "가람")], decisions=[(2, 2, 3, "False")])
    assert_same_rows(events, [("merged", 2, 1, 1, 0, 0), ("split", 2, 3, 1, 0, 0)])


def test_replaying_events_from_ten_batches_matches_final_masters(spark, tmp_path):
    rng = random.Random(1)
    names = [f"vendor {n}" for n in range(30)]
    records = [
        (n, rng.choice(names), rng.choice([None] * 6 + [f"no {n % 5}"]))
        for n in range(50)
    ]
    aliases = [tuple(rng.sample(names, 2)) for _ in range(6)]
    pairs = [rng.sample(range(50), 2) for _ in range(12)]
    decisions = [
        (
            n,
            *rng.choice(pairs),
            rng.choice(["True", "False"]),
            datetime(2024, 1, 1 + n % 10),
        )
        for n in range(60)
    ]
    for n in range(10):
        release = merge(
            spark, tmp_path / "steps", records[n::10], aliases[n::10], decisions[n::10]
        )

    events = release.read(lineage.EVENTS).collect()
    record_counts = Counter()
    for event in events:
        record_counts.update(
            {event.to_master: event.records, event.from_master: -event.records}
        )
    final_masters = companies(release)
    assert {"created", "joined", "merged", "split"} <= {event.event for event in events}
    assert +record_counts == {
        master_id: len(members) for master_id, members in final_masters.items()
    }
    assert -record_counts == {None: len(records)} and release.report["masters"] == len(
        final_masters
    )
    full_build_masters = companies(
        merge(spark, tmp_path / "once", records, aliases, decisions)
    )
    assert set(final_masters.values()) == set(full_build_masters.values())


def test_change_set_contains_only_resent_and_reassigned_facts(
    spark, tmp_path, no_broadcast, monkeypatch
):
    changed_ids, original_upsert = [], Release.upsert

    def spy_upsert(release, name, *args):
        written_df = original_upsert(release, name, *args)
        if name == lineage.FACTS:
            changed_ids.extend(row.entry_id for row in written_df.collect())
        return written_df

    merge(
        spark,
        tmp_path,
        [(1, "가람")],
        facts=[(-65, 1, 5), (63, 1, 6), (64, 2, 7), (65, 2, 1)],
    )
    monkeypatch.setattr(Release, "upsert", spy_upsert)
    release = merge(
        spark, tmp_path, [(2, "누리")], facts=[(-65, 2, 8), (62, 1, 9), (65, 1, 2)]
    )

    facts = sorted(
        release.read(lineage.FACTS).select("entry_id", "amount", "master_id").collect()
    )
    assert facts == [(-65, 8, 2), (62, 9, 1), (63, 6, 1), (64, 7, 2), (65, 2, 1)]
    assert sorted(changed_ids) == [-65, 64, 65]
