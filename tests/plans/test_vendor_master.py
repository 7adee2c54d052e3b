from collections import Counter
from decimal import Decimal

import pytest

from plumbledger.errors import JoinIntegrityError
from plumbledger.plans.costs.sql import COST_ENTRIES_CLEAN, COST_QUARANTINE
from plumbledger.plans.vendors import master
from plumbledger.plans.vendors.sql import VENDOR_ALIAS_RESOLVE
from plumbledger.sources.releases import Release
from tests.support import models
from tests.support.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.support.exports import read_rows, write_exports


def brute_force_vendor_groups(
    source: str, tmp_dir
) -> tuple[dict[int, int], dict[int, str], set[int]]:
    """Return each record's group ID (its first record), group BRNs and unapplied decision IDs."""
    alias_source = write_exports(
        tmp_dir,
        vendor_registry=read_rows(source, "vendor_registry"),
        vendor_aliases=[row[1:3] for row in read_rows(source, "vendor_alias_log")],
    )
    clusters = {
        row[0]: row[2] for row in sorted(run_sql(VENDOR_ALIAS_RESOLVE, alias_source)[1])
    }
    min_ids = {key: record for record, key in reversed(clusters.items())}
    brns = {
        record: key[4:] for key, record in min_ids.items() if key.startswith("BRN:")
    }

    latest = {}
    decisions = read_rows(source, "review_decisions")
    for n, a, b, text, _ in sorted(decisions, key=lambda row: (row[4], row[0])):
        if (
            a in clusters
            and b in clusters
            and (text or "").lower() in ("true", "false")
        ):
            latest.pop(frozenset((a, b)), None)
            latest[frozenset((a, b))] = (
                n,
                min_ids[clusters[a]],
                min_ids[clusters[b]],
                text.lower(),
            )
    effective = {
        n: (a, b, text == "true") for n, a, b, text in latest.values() if a != b
    }
    groups = models.merge_sequentially(min_ids.values(), effective.values(), set(brns))
    return (
        {record: groups[min_ids[key]] for record, key in clusters.items()},
        {groups[record]: brn for record, brn in brns.items()},
        {
            n
            for n, (a, b, accepted) in effective.items()
            if accepted and groups[a] != groups[b]
        },
    )


def test_vendor_master_outputs_match_brute_force(spark, source, tmp_path):
    master_df = master.vendor_master_publish(spark, source, str(tmp_path / "output"))

    groups, brns, unapplied = brute_force_vendor_groups(source, tmp_path)
    bookings = dict(read_rows(source, "cost_bookings"))
    names = models.raw_names(source)
    _, costs = run_sql(COST_ENTRIES_CLEAN, source)
    facts = [(*row, groups.get(bookings.get(row[0]))) for row in costs]
    sizes = Counter(groups.values())
    fact_counts = Counter(f[-1] for f in facts)
    totals = Counter()
    for fact in facts:
        totals[fact[-1]] += fact[4]
    expected = [
        (n, n if n is None else names[n].strip(), brns.get(n), sizes[n], fact_counts[n])
        for n in sizes.keys() | fact_counts.keys()
    ]
    assert_same_rows(
        master_df.collect(), [(*row, Decimal(totals[row[0]])) for row in expected]
    )

    release = Release(spark, tmp_path / "output")
    assert dict(release.read(master.RECORD_GROUPS).collect()) == groups
    assert_same_rows(
        release.read(master.FACTS).collect(), [(*f, f[-1] is None) for f in facts]
    )
    assert {
        row.decision_id for row in release.read("unapplied_acceptances").collect()
    } == unapplied
    assert_matches_sql(release.read("quarantine"), COST_QUARANTINE, source)


def test_duplicate_booking_blocks_publishing(spark, tmp_path):
    source = write_exports(
        tmp_path,
        vendor_registry=[(1, "a"), (2, "b")],
        cost_entries=[(1, 1, "1", "1", "5")],
        cost_bookings=[(1, 1), (1, 2)],
    )
    with pytest.raises(JoinIntegrityError, match="entry_id"):
        master.vendor_master_publish(spark, source, str(tmp_path / "output"))
    assert list(Release(spark, tmp_path / "output")) == []
