"""Tests for the command-line interface, using synthetic exports."""

import json
from pathlib import Path

import pytest

from plumbledger.catalog import BATCH_JOBS
from plumbledger.cli import main
from plumbledger.plans.vendors.resolution import ENTITY_IDS
from plumbledger.sources.releases import Release
from tests.support.compare import collect_rows
from tests.support.exports import write_exports

EXPORTS = {
    "cost_entries": "entry_id,contract_id,qty,unit_price_raw,amount_raw,posted_at\n"
    '1,4,"1,000",1.5,"₩1,500",\n2,5,1,1,,\n',
    "vendor_registry": "record_id,vendor_name_raw,business_no\n"
    "1, 가람건설 ,\n2,가람건설산업,000-1\n",
    "daily_progress": "report_id,site_id,work_date,crew_size,manhours\n1,A,2025-03-03,,\n",
    "holidays": "holiday_date\n2025-01-01\n",
}


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str]:
    for name, text in EXPORTS.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(tmp_path), str(tmp_path / "output")


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        BATCH_JOBS
    )


def test_ledger_from_csv_files(spark, folders, capsys):
    source, output = folders
    assert (
        main(["run", "cost_ledger_publish", "--source", source, "--output", output])
        == 0
    )
    release = Release(spark, output)
    assert collect_rows(release.read("clean_cost_entries")) == [
        (1, 4, 1000, "1.5", "₩1,500", 1500, 1.5, 1500, 1, "가람건설", False)
    ]
    assert collect_rows(release.read("quarantine")) == [(2, "", "amount not parseable")]

    capsys.readouterr()
    assert main(["show", output]) == 0
    summary = json.loads(capsys.readouterr().out)
    assert summary["tables"] == [
        "clean_cost_entries",
        "quarantine",
        "review_queue",
        "stage_log",
    ]

    assert main(["export", output, "review_queue", "--to", f"{source}/queue"]) == 0
    [exported] = Path(source, "queue").glob("*.csv")
    assert exported.read_text(encoding="utf-8").splitlines() == [
        "entity_a,name_a,entity_b,name_b,similarity",
        "1,가람건설,2,가람건설산업,0.8",
    ]
    assert main(["show", output, "no_such_table"]) == 2


def test_failed_quality_check_returns_nonzero_exit_code(spark, folders):
    source, output = folders
    assert main(["run", "labour_clean", "--source", source, "--output", output]) == 1
    assert list(Release(spark, output)) == []


def test_run_land_and_merge_commands_publish_to_output(spark, folders):
    source, output = folders
    assert main(["run", "money_parse", "--source", source, "--output", output]) == 0
    assert (
        main(
            [
                "land",
                "cost_entries",
                "--files",
                f"{source}/cost_*.csv",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert main(["merge", "vendor_master", "--source", source, "--output", output]) == 2
    assert (
        main(["merge", "vendor_records", "--source", source, "--output", output]) == 0
    )
    assert list(Release(spark, output)) == [
        "cost_entries",
        "money_parse",
        "vendor_records",
    ]
    assert ENTITY_IDS in Release(spark, output)


def test_later_batch_takes_precedence_for_revisions_without_ids(spark, tmp_path):
    output = str(tmp_path / "output")
    (tmp_path / "contracts.csv").write_text(
        "contract_id,vendor_id,contract_amount,signed_date\n1,7,100,\n"
    )
    for command, grades in (
        ("run contract_view_build", "SSB"),
        ("merge contract_view", "A"),
    ):
        lines = ["vendor_id,vendor_name,grade,effective_from"]
        lines += [f"7,x,{grade},2024-07-01" for grade in grades]
        (tmp_path / "vendor_history.csv").write_text("\n".join(lines))
        assert (
            main([*command.split(), "--source", str(tmp_path), "--output", output]) == 0
        )
        assert Release(spark, output).read("contract_view").first().grade == grades[-1]


def test_diff_compares_two_ledger_releases(spark, tmp_path):
    for name, corrections in (("earlier", []), ("later", [(1, 1, "7")])):
        source = write_exports(
            tmp_path, cost_entries=[(1, 1, "1", "1", "5")], cost_corrections=corrections
        )
        arguments = ["--source", source, "--output", str(tmp_path / name)]
        assert main(["run", "booked_ledger_publish", *arguments]) == 0
    earlier, later, output = (
        str(tmp_path / name) for name in ("earlier", "later", "output")
    )
    assert main(["diff", earlier, later, "--output", output]) == 0
    differences = Release(spark, output).read("ledger_differences")
    assert collect_rows(differences) == [(1, "changed", 5, 7, 2, None, None)]

    corrupted_release = Release(spark, later)
    corrupted_release.append("booked_ledger", corrupted_release.read("booked_ledger"))
    corrupted_release.publish()
    assert main(["diff", earlier, later]) == 1


def test_stream_processes_available_files(spark, tmp_path):
    (tmp_path / "cost_entries").mkdir()
    (tmp_path / "cost_entries" / "1.csv").write_text(
        EXPORTS["cost_entries"], encoding="utf-8"
    )
    output = str(tmp_path / "output")
    arguments = ["--inbox", str(tmp_path), "--output", output, "--format", "csv"]
    assert main(["stream", "clean_costs", *arguments]) == 0
    assert Release(spark, output).report["rows_in"] == 2
    with pytest.raises(SystemExit):
        main(["stream", "payments", *arguments])
