"""Tests that evaluate each model on held-out data and check for label leakage."""

import math
import random
from statistics import mean

import pytest

from plumbledger.learning.aliases import ALIAS_SUGGESTIONS, learned_alias_suggestions
from plumbledger.learning.manhours import fit_manhours, learned_manhours_fill
from plumbledger.learning.review_ranking import learned_review_ranking, compute_roc_auc
from plumbledger.plans.labour.sql import LABOUR_CLEAN
from plumbledger.plans.vendors.sql import build_name_key_sql
from plumbledger.sources.releases import Release
from plumbledger.sources.schemas import SCHEMAS
from tests.support import models
from tests.support.compare import assert_same_rows, run_sql
from tests.support.exports import read_rows, write_exports


@pytest.fixture(scope="module")
def large(data_dir) -> str:
    return str(data_dir / "sf0.1")


def write_modified_exports(source: str, output_dir, **overrides) -> str:
    return write_exports(
        output_dir, **({name: read_rows(source, name) for name in SCHEMAS} | overrides)
    )


def test_every_unsubmitted_report_gets_valid_prediction(spark, source):
    rows = learned_manhours_fill(spark, source).collect()
    unsubmitted_sql = f"""
        SELECT report_id, report_id % 4 = 0, manhours FROM ({LABOUR_CLEAN}) WHERE is_estimated"""
    assert_same_rows([row[:3] for row in rows], run_sql(unsubmitted_sql, source)[1])
    assert all(0 <= row.predicted_manhours < math.inf for row in rows)


@pytest.mark.parametrize("size", ["sample", "large"])
def test_manhours_model_outperforms_median_baseline(spark, request, reported, size):
    source = request.getfixturevalue(size)
    valid_audits_sql = "FROM labour_audits WHERE lower(confirmed) = 'true' AND NOT isnan(manhours_true)"
    labels = {
        report_id: hours for report_id, hours, _ in run_sql(valid_audits_sql, source)[1]
    }
    held_out_rows = (
        learned_manhours_fill(spark, source).filter("held_out").dropna().collect()
    )
    eval_rows = [row for row in held_out_rows if row.report_id in labels]
    baseline_mae, model_mae = (
        mean(abs(row[n] - labels[row.report_id]) for row in eval_rows) for n in (2, 3)
    )
    assert len(eval_rows) >= 30 and model_mae <= 0.8 * baseline_mae
    assert reported("mean absolute error") == pytest.approx(
        (len(eval_rows), model_mae, baseline_mae)
    )


def test_held_out_audits_do_not_leak_into_training(spark, sample, tmp_path):
    train_audits = [row for row in read_rows(sample, "labour_audits") if row[0] % 4]
    predictions_df = learned_manhours_fill(
        spark, write_modified_exports(sample, tmp_path, labour_audits=train_audits)
    )
    assert_same_rows(
        predictions_df.collect(), learned_manhours_fill(spark, sample).collect()
    )


@pytest.mark.parametrize("audits", [0, 1, 2, 30])
def test_manhours_model_handles_few_or_no_audits(spark, caplog, audits):
    features = ["stopped", "fading", "saturday", "vs_near", "vs_weekday", "vs_crew"]
    examples_df = spark.range(40).selectExpr(
        "100D AS level",
        f"if(id < {audits}, 150D + id % 2, NULL) AS manhours_true",
        *(f"0D AS {name}" for name in features),
    )
    (predicted,) = examples_df.select(fit_manhours(examples_df)).first()
    assert predicted == pytest.approx(150 if audits else 100, abs=1)
    assert ("no audit to learn from" in caplog.text) == (audits == 0)


def test_every_queued_pair_gets_a_score(spark, source):
    rows = learned_review_ranking(spark, source).collect()
    labels = models.entity_labels(source)
    expected = [
        (
            a,
            b,
            a % 3 == 0,
            labels[a] == labels[b] if a in labels and b in labels else None,
        )
        for a, b in models.queue_scores(source)
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row.match_score <= 1 for row in rows)


def test_matches_rank_above_non_matches(spark, large, reported):
    held_out_df = learned_review_ranking(spark, large).filter("held_out")
    rows = held_out_df.collect()
    positive_scores, negative_scores = (
        [row.match_score for row in rows if row.same_label is is_match]
        for is_match in (True, False)
    )
    auc = mean((a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores)
    assert min(len(positive_scores), len(negative_scores)) >= 20 and auc >= 0.8
    assert compute_roc_auc(held_out_df) == pytest.approx(auc, abs=0.01)
    assert reported("true pair ranks higher") == pytest.approx((auc,), abs=0.01)


def test_held_out_review_decisions_do_not_leak_into_training(spark, sample, tmp_path):
    first_record_ids = {
        entity_id: row["first_record_id"]
        for entity_id, row in models.entities(sample).items()
    }
    decisions = read_rows(sample, "review_decisions")
    decisions += [
        (-index, first_record_ids[b], first_record_ids[a], "False", decisions[0][4])
        for index, (a, b) in enumerate(models.queue_scores(sample))
        if a % 3 == 0
    ]
    ranking_df = learned_review_ranking(
        spark, write_modified_exports(sample, tmp_path, review_decisions=decisions)
    )
    assert_same_rows(
        ranking_df.collect(), learned_review_ranking(spark, sample).collect()
    )


def test_every_unaliased_latin_key_is_listed_and_evaluated(spark, source, tmp_path):
    alias_keys_sql = f"SELECT {build_name_key_sql('alias_name')}, {build_name_key_sql('official_name')} FROM vendor_aliases"
    aliased_keys = {key for row in run_sql(alias_keys_sql, source)[1] for key in row}
    labels_by_key = {row["norm_key"]: set() for row in models.resolved(source).values()}
    for record_id, label in models.record_labels(source).items():
        labels_by_key[models.resolved(source)[record_id]["norm_key"]].add(label)
    hangul_keys = {key for key in labels_by_key if not key.isascii()}

    rows = learned_alias_suggestions(spark, source, str(tmp_path)).collect()

    assert sorted(row.latin_key for row in rows) == sorted(
        labels_by_key.keys() - hangul_keys - aliased_keys - {""}
    )
    for latin_key, suggested_key, is_evaluated, is_correct in rows:
        expected_keys = {
            key for key in hangul_keys if labels_by_key[key] & labels_by_key[latin_key]
        }
        assert suggested_key is None or suggested_key in hangul_keys
        assert (is_evaluated, is_correct) == (
            bool(expected_keys),
            suggested_key in expected_keys if expected_keys else None,
        )
    written_df = Release(spark, tmp_path).read(ALIAS_SUGGESTIONS)
    assert_same_rows(written_df.collect(), [row[:2] for row in rows])


def test_long_names_are_matched_without_truncation(spark, tmp_path):
    # Prefix a fictional name with random letters to simulate a pasted note.
    prefix = "".join(random.Random(1).choices("xyzw", k=100_000))
    source = write_exports(
        tmp_path,
        vendor_registry=[(1, f"{prefix} Nada Gana"), (2, "나다가나"), (3, "다가다가")],
        vendor_aliases=[
            ("Gana", "가나"),
            ("Gada", "가다"),
            ("Naga", "나가"),
            ("Nada", "나다"),
        ]
        + [
            ("Daga", "다가"),
            ("Dana", "다나"),
            ("Go", "고"),
            ("No", "노"),
            ("Do", "도"),
        ],
    )
    assert learned_alias_suggestions(spark, source).first().suggested_key == "나다가나"


def test_alias_suggestions_meet_accuracy_threshold(spark, large):
    eval_rows = learned_alias_suggestions(spark, large).filter("judged").collect()
    assert len(eval_rows) >= 100 and mean(row.correct for row in eval_rows) >= 0.5
