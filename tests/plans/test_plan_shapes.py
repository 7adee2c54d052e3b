"""Tests for physical plan properties that matter only at scale."""

import re

import pytest

from plumbledger.catalog import BATCH_JOBS
from plumbledger.operators.coercion import coerce_entries
from plumbledger.operators.similarity_join import SimilarityJoin
from plumbledger.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_cost_coercion_parses_once_in_jvm_without_shuffle(spark, sample, plan_of):
    plan = plan_of(coerce_entries(read_table(spark, sample, "cost_entries")).clean)
    assert plan.count("regexp_replace") == 1
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("money_parse", {"entry_id", "amount_raw"}),
        ("rounding_gap_by_contract", {"contract_id", "qty", "unit_price_raw"}),
        ("labour_missing_profile", {"work_date", "manhours"}),
        ("vendor_name_keys", {"record_id", "vendor_name_raw"}),
        (
            "key_cardinality_report",
            {"contract_id", "vendor_id", "payment_id", "entry_id"},
        ),
        ("join_hazard_profile", {"contract_id", "vendor_id", "contract_amount"}),
    ],
)
def test_scans_prune_unused_columns(spark, sample, plan_of, name, columns):
    schemas = re.findall("ReadSchema: (.*)", plan_of(BATCH_JOBS[name](spark, sample)))
    assert set(re.findall(r"(\w+):", " ".join(schemas))) == columns


def test_salting_reads_only_id_join_key_and_amount(
    spark, sample, no_broadcast, plan_of
):
    plan = plan_of(BATCH_JOBS["foreign_key_coverage"](spark, sample))
    [cost_schema] = [
        s for s in re.findall("ReadSchema: (.*)", plan) if "amount_raw" in s
    ]
    assert re.findall(r"(\w+):", cost_schema) == [
        "entry_id",
        "contract_id",
        "amount_raw",
    ]


@pytest.mark.parametrize(
    "name",
    [
        "cost_ledger_publish",
        "cost_entries_clean",
        "cost_entries_with_vendor",
        "cost_coercion_profile",
        "guarded_join_verdicts",
        "vendor_master_publish",
    ],
)
def test_job_parses_amounts_once(spark, awkward, no_broadcast, name):
    def get_executed_plans() -> dict[int, str]:
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        recent = store.executionsList(max(0, store.executionsCount() - 100), 100)
        executions = map(recent.apply, range(recent.size()))
        return {e.executionId(): e.physicalPlanDescription() for e in executions}

    last_id = max(get_executed_plans(), default=-1)
    BATCH_JOBS[name](spark, awkward).collect()
    assert (
        sum(
            "₩" in plan
            for exec_id, plan in get_executed_plans().items()
            if exec_id > last_id
        )
        == 1
    )


def test_similarity_join_uses_equi_join_and_scores_pairs_once(spark, sample, plan_of):
    registry_df = read_table(spark, sample, "vendor_registry")
    names_df = registry_df.selectExpr(
        "record_id AS id", "vendor_name_raw AS text"
    ).dropna()
    plan = plan_of(SimilarityJoin(names_df, 0.8).pairs())
    assert (
        "SortMergeJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    )
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1
