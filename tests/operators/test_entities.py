"""Tests for entity resolution. All company names and registration numbers are synthetic."""

import random

import pytest

from plumbledger.operators.entities import resolve_entities, review_queue
from plumbledger.operators.frames import summary_table
from plumbledger.operators.pair_scores import compute_pairwise_metrics
from plumbledger.operators.verdicts import find_conflict_free_groups
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.exports import export
from tests.support.models import assert_valid_merge, merge_sequentially

REGISTRY = [
    (1, " (주)가람건설", ""),
    (2, "가람건설산업", None),
    (3, "가람 건설", "000-2"),
    (4, "Garam E&C", "000-1"),
    (5, "가람건설", "000-1"),
    (6, "サトリ", " "),
    (7, None, None),
]


def test_resolves_by_registration_number_then_name(spark):
    resolution = resolve_entities(
        export(spark, "vendor_registry", REGISTRY[::-1]).repartition(3)
    )
    records_df = resolution.records.orderBy("record_id")
    assert collect_rows(
        records_df.select("cluster_key", "brn_inferred", "entity_id")
    ) == [
        ("BRN:000-1", True, 1),
        ("가람건설산업", False, 2),
        ("BRN:000-2", False, 3),
        ("BRN:000-1", False, 1),
        ("BRN:000-1", False, 1),
        ("", False, 4),
        ("", False, 4),
    ]
    assert collect_rows(review_queue(resolution.entities)) == [
        (1, "(주)가람건설", 3, "가람 건설", 1.0),
        (1, "(주)가람건설", 2, "가람건설산업", 0.8),
        (2, "가람건설산업", 3, "가람 건설", 0.8),
    ]


def test_compute_pairwise_metrics(spark):
    rows = [
        (1, "a", 1),
        (1, "a", 2),
        (1, "b", 3),
        (2, "a", 4),
        (None, "a", 5),
        (None, "c", 6),
    ]
    records_df = summary_table(spark, rows, "truth int, coarse string, apart int")
    assert_same_rows(
        compute_pairwise_metrics(records_df, ["coarse", "apart"], "truth").collect(),
        [("coarse", 3, 3, 3, 1, 1 / 3, 1 / 3), ("apart", 6, 0, 3, 0, 1.0, 0.0)],
    )


@pytest.mark.parametrize("verdicts_per_task", [10_000, 500, 100])
def test_conflict_free_groups_match_sequential_merge_at_any_task_size(
    spark, verdicts_per_task
):
    rng = random.Random(4)
    ids_with_brn = set(rng.sample(range(400), 90))
    verdicts = [(*rng.sample(range(390), 2), rng.random() < 0.8) for _ in range(600)]
    verdicts += [(0, leaf, True) for leaf in range(1, 60)] + [
        (395, 396, True),
        (397, 398, False),
    ]
    verdicts += [(*rng.sample(range(1, 60), 2), False) for _ in range(30)]
    rows = [
        (a, b, a in ids_with_brn, b in ids_with_brn, accepted)
        for a, b, accepted in verdicts
    ]
    schema = "entity_a long, entity_b long, numbered_a boolean, numbered_b boolean"
    schema += ", accepted boolean"
    random.Random(verdicts_per_task).shuffle(rows)

    group_by_entity = dict(
        find_conflict_free_groups(
            summary_table(spark, rows, schema), verdicts_per_task
        ).collect()
    )

    merged = {n: group_by_entity.get(n, n) for n in range(400)}
    assert merged == merge_sequentially(range(400), sorted(verdicts), ids_with_brn)
    assert_valid_merge(merged, verdicts, ids_with_brn)


def test_pairwise_metrics_use_row_counts_of_provided_groups(spark):
    rows = [("a", 1, 1), ("a", 2, 1), ("a", 3, 2), ("b", 4, None), ("c", 5, None)]
    records_df = spark.createDataFrame(
        rows, "coarse string, apart bigint, truth bigint"
    )
    groups = {"coarse": spark.range(3), "apart": spark.range(5)}
    assert_same_rows(
        compute_pairwise_metrics(
            records_df.dropna(), list(groups), "truth", groups
        ).collect(),
        [("coarse", 3, 3, 1, 1, 1 / 3, 1.0), ("apart", 5, 0, 1, 0, 1.0, 0.0)],
    )
