"""The ledger job scans its written output only once. All test data is synthetic."""

import pytest

from plumbledger.errors import DataQualityError
from plumbledger.plans.ledger import publish
from plumbledger.sources.releases import Release
from tests.support.exports import write_exports
from tests.support.scans import count_scanned_rows


def test_stage_counts_need_one_scan_each_of_export_and_ledger(spark, tmp_path):
    size, output = 5000, str(tmp_path / "output")
    entries = [(n or None, n or None, "2", "3", "5") for n in range(size)] + [(size, 1)]
    vendors = [(1, "north"), (1, "north"), (2, None), (None, "")]
    source = write_exports(tmp_path, cost_entries=entries, vendor_registry=vendors)

    assert (
        count_scanned_rows(
            spark, lambda: publish.cost_ledger_publish(spark, source, output)
        )
        // size
        == 2
    )
    stages = sorted(Release(spark, output).read(publish.STAGE_LOG).collect())
    expected = [
        (size + 1, size, 1),
        (4, 4, 0),
        (4, 2, 0),
        (size, size, 0),
        (size, size, 0),
    ]
    assert [stage[1:4] for stage in stages] == expected


def test_dropped_row_fails_reconciliation(spark, tmp_path, monkeypatch):
    attach = publish.attach
    monkeypatch.setattr(
        publish, "attach", lambda *a, **kw: attach(*a, **kw).filter("entry_id != 1")
    )
    source = write_exports(
        tmp_path, cost_entries=[(n, 1, "2", "3", "5") for n in range(3)]
    )
    with pytest.raises(DataQualityError, match="every readable row written"):
        publish.cost_ledger_publish(spark, source)
