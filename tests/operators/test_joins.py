from datetime import date

import pytest
from pyspark.sql import functions as F

from plumbledger.errors import JoinIntegrityError
from plumbledger.operators.dimensions import build_current_dimension
from plumbledger.operators.frames import summary_table
from plumbledger.operators.joins import guarded_join, one_to_one_join
from tests.support.compare import assert_same_rows
from tests.support.exports import export

JANUARY, JUNE = date(2024, 1, 1), date(2024, 6, 1)


@pytest.fixture
def facts(spark):
    rows = [(1, 10, "x"), (1, 20, "x"), (2, None, "x"), (3, 40, "x"), (None, 50, "x")]
    return summary_table(spark, rows, "vendor int, amount bigint, name string")


def make_vendors_df(spark, *rows):
    return summary_table(spark, rows, "vendor int, name string")


def test_unmatched_rows_are_retained_and_flagged(spark, facts):
    dimension_df = make_vendors_df(spark, (1, "one"), (2, None), (None, "unknown"))
    joined_df, totals_before, totals_after = guarded_join(
        facts, dimension_df, "vendor", "amount"
    )
    assert totals_before == totals_after == (5, 120)
    assert joined_df.columns == [
        "vendor",
        "amount",
        "name",
        "name_dimension",
        "unmatched",
    ]
    assert_same_rows(
        joined_df.drop("name").collect(),
        [
            (1, 10, "one", False),
            (1, 20, "one", False),
            (2, None, None, False),
            (3, 40, None, True),
            (None, 50, "unknown", False),
        ],
    )


@pytest.mark.parametrize("key", [1, 99, None])
def test_rejects_duplicate_key_before_joining(spark, facts, key):
    dimension_df = make_vendors_df(spark, (key, "a"), (key, "a"))
    with pytest.raises(JoinIntegrityError, match="key 'vendor' is not unique"):
        guarded_join(facts, dimension_df, "vendor", "amount", store=pytest.fail)


def test_row_loss_error_reports_count_and_total(spark, facts):
    message = "row count went from 5 to 2; total of 'amount' went from 120 to 30"
    with pytest.raises(JoinIntegrityError, match=message):
        guarded_join(
            facts,
            make_vendors_df(spark, (1, "a")),
            "vendor",
            "amount",
            store=lambda df: df.filter("NOT unmatched"),
        )


def test_rejects_existing_unmatched_column(spark, facts):
    joined_df = guarded_join(facts, make_vendors_df(spark), "vendor", "amount").rows
    with pytest.raises(ValueError, match="unmatched"):
        guarded_join(joined_df, make_vendors_df(spark), "vendor", "amount")


def test_tolerance_for_floating_point_measures(spark, facts):
    def perturb_amounts(df):
        return df.withColumn("amount", F.col("amount") + 0.001)

    join_args = (
        facts.withColumn("amount", F.col("amount") / 3),
        make_vendors_df(spark),
        "vendor",
        "amount",
    )
    guarded_join(*join_args, store=perturb_amounts, tolerance=0.01)
    with pytest.raises(JoinIntegrityError, match="total of 'amount'"):
        guarded_join(*join_args, store=perturb_amounts)


def test_one_to_one_join_checks_both_sides(spark, facts):
    unique_df = make_vendors_df(spark, (1, "a"), (2, "b"))
    assert (
        one_to_one_join(
            unique_df, facts.filter("amount < 20").drop("name"), "vendor"
        ).count()
        == 1
    )
    for sides in ((unique_df, facts), (facts, unique_df)):
        with pytest.raises(JoinIntegrityError):
            one_to_one_join(*sides, "vendor")


def test_current_dimension_uses_latest_non_null_value_per_attribute(spark):
    history = [
        (1, 1, "old name", "A", JANUARY),
        (2, 1, None, "", JUNE),
        (4, 2, "loaded later", None, JUNE),
        (3, 2, "z loaded first", "B", JUNE),
        (5, 3, "undated", None, None),
        (6, 3, "z dated", "C", JUNE),
        (7, None, "nobody", "S", JUNE),
    ]
    current_df = build_current_dimension(
        export(spark, "vendor_history", history * 2),
        "vendor_id",
        "effective_from",
        "revision_id",
    )
    assert_same_rows(
        current_df.collect(),
        [
            (1, "old name", "", JUNE),
            (2, "loaded later", "B", JUNE),
            (3, "undated", "C", JUNE),
        ],
    )
