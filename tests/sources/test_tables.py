"""Tests for CSV ingestion. All test data, including malformed lines, is synthetic."""

import random
from datetime import date, datetime

import pytest

from plumbledger.errors import DataQualityError
from plumbledger.plans.billing.vendor_master import current_vendors
from plumbledger.plans.landing import land_cost_export, land_progress_export
from plumbledger.sources.csv_files import write_csv
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_table
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.exports import export

PROGRESS_HEADER = "report_id,site_id,work_date,crew_size,manhours,received_at\n"
COST_HEADER = "entry_id,contract_id,qty,unit_price_raw,amount_raw,posted_at\n"


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    text = "\N{BYTE ORDER MARK}grade,note,vendor_id,effective_from,vendor_name\r\n"
    text += ' A ,x,7,2024-07-01,"가람, ""본사"""\r\nB,,7,,\r\n'
    (tmp_path / "vendor_history.csv").write_bytes(text.encode())
    assert collect_rows(read_table(spark, str(tmp_path), "vendor_history")) == [
        (0, 7, '가람, "본사"', " A ", date(2024, 7, 1)),
        (1, 7, None, "B", None),
    ]


@pytest.mark.parametrize("padded", ["1.csv", "2.csv"])
def test_revisions_without_ids_are_ordered_by_file_name_and_line(
    spark, tmp_path, padded
):
    (tmp_path / "vendor_history.csv").mkdir()
    for name, grades in {"1.csv": "SA", "2.csv": "CB"}.items():
        lines = [f"7,x,{grade},2024-07-01" for grade in grades]
        lines += ["8,y,A,"] * 500 * (name == padded)
        text = "\n".join(["vendor_id,vendor_name,grade,effective_from", *lines])
        (tmp_path / "vendor_history.csv" / name).write_text(text)
    vendors_df = current_vendors(read_table(spark, str(tmp_path), "vendor_history"))
    assert vendors_df.filter("vendor_id = 7").first().grade == "B"


def test_errors_name_missing_exports_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="contracts.csv"):
        read_table(spark, str(tmp_path), "contracts")
    (tmp_path / "contracts.csv").write_text("contract_id,signed_date\n")
    with pytest.raises(DataQualityError, match="vendor_id, contract_amount"):
        read_table(spark, str(tmp_path), "contracts")


def test_cost_ingestion_preserves_raw_text_and_is_idempotent(spark, tmp_path):
    rng = random.Random(6)
    tokens = [*' ,"\\\n\r\t#\xa0\0a₩😀', "\r\n", '""', "NaN", "null", "amount_raw"]
    posted_at = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (
            n,
            n % 5 or None,
            *("".join(rng.choices(tokens, k=rng.randint(0, 4))) for _ in "qpa"),
            posted_at,
        )
        for n in range(2000)
    ]
    csv_dir = str(tmp_path / "files")
    output = str(tmp_path / "landed")
    write_csv(export(spark, "cost_entries", rows).repartition(3), csv_dir)
    for _ in range(2):
        landed_df = land_cost_export(spark, csv_dir, output, exported_rows=len(rows))
        assert_same_rows(
            landed_df.collect(), [(*row, date(2024, 3, 1)) for row in rows]
        )
    assert_same_rows(read_table(spark, output, "cost_entries").collect(), rows)


def test_progress_ingestion_is_incremental(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        PROGRESS_HEADER + "1, A ,,NaN,,2024-03-10 02:30:00\n"
    )
    (tmp_path / "2.csv").write_text(
        PROGRESS_HEADER + "2,B,2024-03-10,0,8.5,2024-03-10T18:00:00\n"
    )
    for name in ("1.csv", "2.csv", "1.csv"):
        landed_df = land_progress_export(
            spark, str(tmp_path / name), str(tmp_path / "landed")
        )
    assert sorted(collect_rows(landed_df)) == [
        (1, " A ", None, None, None, datetime(2024, 3, 10, 2, 30)),
        (2, "B", date(2024, 3, 10), 0, 8.5, datetime(2024, 3, 10, 18)),
    ]


@pytest.mark.parametrize(
    ("land", "text", "complaint"),
    [
        (land_progress_export, PROGRESS_HEADER + "1,A,2024-02-30,1,1,\n", "MALFORMED"),
        (
            land_progress_export,
            PROGRESS_HEADER + "1,A,2024-02-03,many,1,\n",
            "MALFORMED",
        ),
        (land_progress_export, PROGRESS_HEADER + "1,A,2024-02-03\n", "MALFORMED"),
        (land_progress_export, "1,A,2024-02-03,1,1,\n", "header"),
        (
            land_progress_export,
            PROGRESS_HEADER + "1,A,,,,\n1,B,,,,\n",
            "report_id unique",
        ),
        (land_cost_export, COST_HEADER + "1,C-7,1,1,1,\n", "unreadable contract_id"),
        (land_cost_export, COST_HEADER + ",7,1,1,1,\n", "entry_id present"),
        (land_cost_export, COST_HEADER, "landed rows equal exported rows"),
    ],
)
def test_invalid_export_blocks_publishing(spark, tmp_path, land, text, complaint):
    (tmp_path / "export.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        land(
            spark,
            str(tmp_path / "export.csv"),
            str(tmp_path / "landed"),
            exported_rows=1,
        )
    assert Release(spark, tmp_path / "landed").version == 0
