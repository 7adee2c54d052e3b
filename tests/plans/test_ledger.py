"""End-to-end jobs publish all validated outputs and nothing that fails validation."""

import pytest
from pyspark.sql import functions as F

from plumbledger.errors import DataQualityError, JoinIntegrityError
from plumbledger.operators.entities import EntityResolution, resolve_entities
from plumbledger.operators.frames import summary_table
from plumbledger.operators.joins import Totals
from plumbledger.plans.billing import views
from plumbledger.plans.billing.sql import (
    CONTRACT_VIEW_BUILD,
    JOIN_HAZARD_PROFILE,
    ORPHAN_VENDOR_EXPOSURE,
)
from plumbledger.plans.costs.sql import COST_COERCION_PROFILE, COST_QUARANTINE
from plumbledger.plans.labour.cleaning import labour_clean
from plumbledger.plans.labour.sql import LABOUR_CLEAN, LABOUR_STRATEGY_TOTALS
from plumbledger.plans.ledger.checks import validate_and_publish
from plumbledger.plans.ledger.publish import (
    cost_ledger_stage_log,
    publish_ledger,
    stage_ledger,
)
from plumbledger.plans.ledger.refresh import full_refresh
from plumbledger.plans.ledger.restart import cost_ledger_restart
from plumbledger.plans.ledger.shortcuts import rejected_shortcut_guards
from plumbledger.plans.ledger.sql import COST_LEDGER_PUBLISH
from plumbledger.plans.vendors.sql import VENDOR_RESOLVE
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_tables
from tests.support import models
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)
from tests.support.exports import write_exports


def figures(query: str, source: str, agg_expr: str = "NULL") -> tuple:
    return run_sql(f"SELECT count(*), {agg_expr} FROM ({query})", source)[1][0]


def test_stage_log_accounts_for_every_row(spark, source, tmp_path):
    stage_log_df = cost_ledger_stage_log(spark, source, str(tmp_path))

    clean, unmatched = figures(
        COST_LEDGER_PUBLISH, source, "count(*) FILTER (unmatched)"
    )
    quarantined, _ = figures(COST_QUARANTINE, source)
    records = len(models.resolved(source))
    entities = len(models.entities(source))
    assert collect_rows(stage_log_df) == [
        ("1 coerce types", clean + quarantined, clean, quarantined, None, None, None),
        (
            "2 resolve entities",
            records,
            records,
            0,
            entities,
            len(models.queue_scores(source)),
            None,
        ),
        ("3 build dimension", records, entities, 0, None, None, None),
        ("4 attach vendor", clean, clean, 0, None, None, unmatched),
        ("5 verify contract", clean, clean, 0, None, None, None),
    ]
    release = Release(spark, tmp_path)
    assert_matches_sql(release.read("quarantine"), COST_QUARANTINE, source)
    assert_same_rows(
        release.read("review_queue").collect(), models.review_queue(source)
    )


def test_duplicate_entry_id_blocks_publishing(spark, awkward, tmp_path):
    entries_df, registry_df = read_tables(
        spark, awkward, "cost_entries", "vendor_registry"
    )
    with pytest.raises(DataQualityError, match="checks: entry_id unique$"):
        publish_ledger(
            Release(spark, tmp_path), entries_df.union(entries_df), registry_df
        )
    assert list(Release(spark, tmp_path)) == []


def test_duplicate_entity_id_is_rejected(spark, awkward):
    entries_df, registry_df = read_tables(
        spark, awkward, "cost_entries", "vendor_registry"
    )
    valid = resolve_entities(registry_df)
    duplicated = EntityResolution(valid.clustered, valid.entities.union(valid.entities))
    with pytest.raises(JoinIntegrityError, match="entity_id"):
        stage_ledger(Release(spark), entries_df, duplicated)


def test_validation_logs_all_failures_and_publishes_only_valid_tables(
    spark, tmp_path, caplog
):
    schema = "entry_id bigint, amount int, vendor_name string, unmatched boolean"
    candidates = {
        "sound": summary_table(
            spark, [(1, 5, "a", False), (2, -2, None, True)], schema
        ),
        "broken": summary_table(
            spark, [(1, 5, "a", False)] * 2 + [(2, None, None, None)], schema
        ),
    }
    results = validate_and_publish(
        Release(spark, tmp_path), candidates, Totals(2, 3)
    ).collect()
    assert len(results) == 10
    assert all(
        row.passed == row.released == (row.candidate == "sound") for row in results
    )
    assert all(row.check_name in caplog.text for row in results)
    assert list(Release(spark, tmp_path)) == ["sound"]


def test_restart_does_not_drop_or_duplicate_rows(spark, awkward, tmp_path):
    clean_count, amount_total = figures(COST_LEDGER_PUBLISH, awkward, "sum(amount)")
    outputs = {
        "clean_cost_entries": (clean_count, amount_total),
        "quarantine": figures(COST_QUARANTINE, awkward),
        "review_queue": (len(models.queue_scores(awkward)), None),
    }
    expected = [("stopped", name, False, None, None, None) for name in outputs] + [
        (attempt, name, True, row_count, row_count, total)
        for attempt in ("restarted", "repeated")
        for name, (row_count, total) in outputs.items()
    ]
    assert_same_rows(
        cost_ledger_restart(spark, awkward, str(tmp_path)).collect(), expected
    )
    assert len(list((tmp_path / "clean_cost_entries").iterdir())) == 3


def test_refresh_manifest_lists_published_tables(spark, source, tmp_path):
    def build_manifest_row(name: str, query: str, flag_col: str) -> tuple:
        return name, True, *figures(query, source, f"count(*) FILTER ({flag_col})")

    null_count = figures(LABOUR_CLEAN, source, "count(*) - count(manhours)")[1]
    expected = [
        (
            ("labour", False, None, None)
            if null_count
            else build_manifest_row("labour", LABOUR_CLEAN, "is_estimated")
        ),
        build_manifest_row("vendor_records", VENDOR_RESOLVE, "brn_inferred"),
        build_manifest_row("clean_cost_entries", COST_LEDGER_PUBLISH, "unmatched"),
        build_manifest_row("contract_view", CONTRACT_VIEW_BUILD, "unmatched"),
        ("quarantine", True, *figures(COST_QUARANTINE, source)),
        ("review_queue", True, len(models.queue_scores(source)), None),
    ]
    assert_same_rows(full_refresh(spark, source, str(tmp_path)).collect(), expected)
    assert set(Release(spark, tmp_path)) == {"manifest"} | {
        row[0] for row in expected if row[1]
    }


def test_refresh_does_not_publish_tables_downstream_of_failed_job(spark, tmp_path):
    tables = make_edge_case_tables()
    tables["vendor_registry"] *= 2
    output = str(tmp_path / "output")
    with pytest.raises(DataQualityError, match="no null manhours.*record_id unique"):
        full_refresh(spark, write_exports(tmp_path, **tables), output, strict=True)
    assert list(Release(spark, output)) == ["contract_view", "manifest"]


def test_site_with_unimputed_hours_is_returned_but_not_published(
    spark, awkward, tmp_path, caplog
):
    labour_df = labour_clean(spark, awkward, str(tmp_path))
    unimputed_sites_df = (
        labour_df.filter(F.col("manhours").isNull()).select("site_id").distinct()
    )
    assert collect_rows(unimputed_sites_df) == [("never reports",)]
    assert "no null manhours" in caplog.text and list(Release(spark, tmp_path)) == []


def test_contract_view_reports_unmatched_vendors(spark, awkward, tmp_path):
    views.contract_view_build(spark, awkward, str(tmp_path))
    release = Release(spark, tmp_path)
    assert_matches_sql(
        release.read(views.UNMATCHED_VENDORS), ORPHAN_VENDOR_EXPOSURE, awkward
    )
    _, unmatched_count = figures(
        CONTRACT_VIEW_BUILD, awkward, "count(*) FILTER (unmatched)"
    )
    assert release.report["unmatched_rows"] == unmatched_count > 0


def test_cost_join_rejects_duplicate_contract_ids(spark, tmp_path):
    source = write_exports(tmp_path, contracts=[(1, 1), (1, 2)])
    with pytest.raises(JoinIntegrityError, match="contract_id"):
        views.cost_entries_with_vendor(spark, source, str(tmp_path / "output"))
    assert list(Release(spark, tmp_path / "output")) == []


def test_rejected_shortcuts_have_higher_error_than_chosen_strategies(spark, sample):
    def fetch_row(query: str) -> tuple:
        return run_sql(query, sample)[1][0]

    errors_query = (
        f"SELECT strategy, abs(total - true_total) FROM ({LABOUR_STRATEGY_TOTALS})"
    )
    abs_errors = dict(run_sql(errors_query, sample)[1])
    labels = models.record_labels(sample)
    entity_ids = {
        record: row["entity_id"] for record, row in models.resolved(sample).items()
    }
    false_positives = [
        models.count_matching_pairs(cluster_ids[record] for record in labels)
        - models.count_matching_pairs(
            (cluster_ids[record], labels[record]) for record in labels
        )
        for cluster_ids in (models.fuzzy_clusters(sample), entity_ids)
    ]
    errors_by_shortcut = {
        "drop": (abs_errors["drop"], abs_errors["by_cause"]),
        "fill_mean": (abs_errors["fill_mean"], abs_errors["by_cause"]),
        "naive_cast": fetch_row(
            f"SELECT naive_null, unparseable FROM ({COST_COERCION_PROFILE})"
        ),
        "fuzzy_merge": false_positives,
        "raw_join": fetch_row(
            f"SELECT rows_after - contract_rows, 0 FROM ({JOIN_HAZARD_PROFILE})"
        ),
    }
    expected = [
        (name, *map(float, errors), True) for name, errors in errors_by_shortcut.items()
    ]
    assert_same_rows(rejected_shortcut_guards(spark, sample).collect(), expected)


def test_guards_do_not_pass_on_empty_input(spark, empty):
    assert {
        row[1:] for row in collect_rows(rejected_shortcut_guards(spark, empty))
    } == {(0, 0, False)}
