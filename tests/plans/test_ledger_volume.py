"""Ledger jobs broadcast vendor names to avoid shuffling cost entries. Test data is synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from plumbledger.operators import skew
from plumbledger.plans.ledger import publish, refresh, restart
from tests.support.compare import assert_same_rows
from tests.support.exports import write_exports


@pytest.fixture
def exports(tmp_path) -> str:
    amounts = ["1,200", "(30)", "TBD", "KRW 7.25"]
    entries = [(n, n % 11 or None, "2", "3.5", amounts[n % 4]) for n in range(200)]
    vendors = [(n, f"{letter * 5} works") for n, letter in enumerate("abcdefg")]
    return write_exports(tmp_path, cost_entries=entries, vendor_registry=vendors)


@pytest.fixture
def shuffled_columns(spark, monkeypatch, capsys):
    """Capture the columns shuffled by Parquet writes, with automatic broadcast joins suppressed."""
    columns = set()
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        for exchange in re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out):
            columns.update(re.findall(r"(\w+)#", exchange))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    yield columns
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_restart_attempts_do_not_shuffle_entries(spark, exports, shuffled_columns):
    df = restart.cost_ledger_restart(spark, exports).filter(
        "output_name = 'clean_cost_entries'"
    )
    metrics_df = df.filter("published").select(
        "row_count", "distinct_keys", "amount_total"
    )
    assert metrics_df.collect() == [(150, 150, 58_862.5)] * 2
    assert "norm_key" in shuffled_columns and "amount_raw" not in shuffled_columns


@pytest.mark.parametrize("slice_bytes", [200, 70, 1])
def test_ledger_is_independent_of_broadcast_slice_size(
    spark, exports, monkeypatch, slice_bytes
):
    expected = publish.cost_ledger_publish(spark, exports).collect()
    monkeypatch.setattr("plumbledger.operators.skew.SLICE_BYTES", slice_bytes)
    assert_same_rows(publish.cost_ledger_publish(spark, exports).collect(), expected)


def test_full_refresh_does_not_shuffle_entries(spark, exports, shuffled_columns):
    assert ("clean_cost_entries", True, 150, 14) in refresh.full_refresh(
        spark, exports
    ).collect()
    assert "norm_key" in shuffled_columns and "amount_raw" not in shuffled_columns


def test_stage_log_sums_counts_across_passes(
    spark, exports, shuffled_columns, monkeypatch
):
    monkeypatch.setattr("plumbledger.operators.skew.SLICE_BYTES", 200)
    stages = sorted(publish.cost_ledger_stage_log(spark, exports).collect())
    assert stages[0][1:4] == (200, 150, 50)
    assert stages[3][1:] == (150, 150, 0, None, None, 14)
    assert "norm_key" in shuffled_columns and "amount_raw" not in shuffled_columns


def test_publish_does_not_shuffle_entries(spark, exports, shuffled_columns):
    ledger = publish.cost_ledger_publish(spark, exports).collect()
    vendors = {n: f"{'abcdefg'[n % 7] * 5} works" for n in range(1, 11)}
    assert len(ledger) == 150
    assert all(row.vendor_name == vendors.get(row.contract_id) for row in ledger)
    assert "norm_key" in shuffled_columns and "amount_raw" not in shuffled_columns


@pytest.fixture
def ledger_writes(spark, tmp_path, monkeypatch):
    """Capture the plan for partitioning by `_side` on each write of type-coerced entries."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def write_and_explain(writer, *args, **kwargs):
        original_parquet(writer, *args, **kwargs)
        if "_side" in writer._df.columns:
            query = (
                "EXPLAIN FORMATTED INSERT INTO sides SELECT entry_id, _side FROM {rows}"
            )
            plans.append(spark.sql(query, rows=writer._df).first().plan)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_explain)
    spark.sql(
        "CREATE TABLE sides (entry_id BIGINT, _side BOOLEAN) USING parquet "
        f"PARTITIONED BY (_side) LOCATION '{tmp_path}/sides'"
    )
    yield plans
    spark.sql("DROP TABLE sides")


def count_sorts(plans: list[str]) -> list[int]:
    return [len(re.findall(r"\) Sort\b", plan)) for plan in plans]


def test_full_refresh_does_not_sort_entries(spark, exports, ledger_writes):
    outputs = refresh.full_refresh(spark, exports).collect()
    assert {
        ("clean_cost_entries", True, 150, 14),
        ("quarantine", True, 50, None),
    } <= set(outputs)
    assert count_sorts(ledger_writes) == [0]


def test_stage_log_job_does_not_sort_in_any_pass(
    spark, exports, ledger_writes, monkeypatch
):
    monkeypatch.setattr("plumbledger.operators.skew.SLICE_BYTES", 200)
    stages = sorted(publish.cost_ledger_stage_log(spark, exports).collect())
    assert stages[0][1:4] == (200, 150, 50)
    assert count_sorts(ledger_writes) == [0, 0, 0]


def test_publish_partitions_interleaved_entries_without_sorting(
    spark, exports, ledger_writes
):
    ledger = publish.cost_ledger_publish(spark, exports).collect()
    assert sorted(row.entry_id for row in ledger) == [
        n for n in range(200) if n % 4 != 2
    ]
    assert count_sorts(ledger_writes) == [0]


def test_stage_log_job_looks_up_only_vendors_in_review_queue(
    spark, tmp_path, no_broadcast, monkeypatch
):
    names = [chr(0xAC00 + n) * 6 for n in range(150)] + ["north works", "north work"]
    source = write_exports(tmp_path, vendor_registry=list(enumerate(names)))
    lookup_sizes = {}
    original_salt = skew._salt_hot_keys

    def count_and_salt(df, lookup_df, *args):
        lookup_sizes[lookup_df.columns[1]] = lookup_df.count()
        return original_salt(df, lookup_df, *args)

    monkeypatch.setattr(skew, "_salt_hot_keys", count_and_salt)
    stages = sorted(publish.cost_ledger_stage_log(spark, source).collect())
    assert (stages[1].entities, stages[1].pairs_queued) == (152, 1)
    assert [
        lookup_sizes[name] for name in ("text_a", "text_b", "name_a", "name_b")
    ] == [2] * 4


def test_shuffle_join_does_not_sort_entries(
    spark, exports, no_broadcast, ledger_writes
):
    ledger = publish.cost_ledger_publish(spark, exports).collect()
    vendors = {n: f"{'abcdefg'[n % 7] * 5} works" for n in range(1, 11)}
    assert len(ledger) == 150
    assert all(row.vendor_name == vendors.get(row.contract_id) for row in ledger)
    assert count_sorts(ledger_writes) == [0]
