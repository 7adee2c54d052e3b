"""Check that approximate profiles match exact results within their stated error bounds."""

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from plumbledger.operators.frames import summary_table
from plumbledger.operators.sketches import group_quantiles, estimate_join_size
from plumbledger.plans.billing import hazards
from plumbledger.plans.costs.profiles import approx_amount_quantiles
from plumbledger.plans.costs.sql import TYPED_CTES
from plumbledger.sources.schemas import SCHEMAS
from tests.support.compare import assert_same_rows, run_sql
from tests.support.exports import read_rows


def read_column(source: str, table: str, column: str) -> list:
    return [row[SCHEMAS[table].names.index(column)] for row in read_rows(source, table)]


def count_keys(source: str, table: str, column: str) -> Counter:
    return Counter(
        value for value in read_column(source, table, column) if value is not None
    )


def test_column_profile(spark, source):
    profile = hazards.approx_column_profile(spark, source).collect()
    assert len(profile) == sum(len(SCHEMAS[table]) for table in hazards.PROFILED_TABLES)
    for table, column, row_count, null_count, blank_count, distinct_count in profile:
        values = read_column(source, table, column)
        blanks = [
            value for value in values if isinstance(value, str) and not value.strip()
        ]
        assert (row_count, null_count, blank_count) == (
            len(values),
            values.count(None),
            len(blanks),
        )
        assert distinct_count == pytest.approx(
            len(set(values) - {None}), rel=0.05, abs=2
        )


def test_hot_keys(spark, source):
    expected = []
    for column in hazards.FAN_OUT_KEYS:
        counts = count_keys(source, *column.split("."))
        total = counts.total()
        expected += [
            (column, key, count, total)
            for key, count in counts.items()
            if 100 * count >= total
        ]
    assert_same_rows(hazards.approx_join_hot_keys(spark, source).collect(), expected)


def test_join_sizes(spark, source):
    estimates = hazards.approx_join_size(spark, source).collect()
    assert [row.join_name for row in estimates] == list(hazards.UNGUARDED_JOINS)
    for join_name, *table_sizes, join_size in estimates:
        *tables, join_key = hazards.UNGUARDED_JOINS[join_name]
        left, right = (count_keys(source, table, join_key) for table in tables)
        assert table_sizes == [len(read_rows(source, table)) for table in tables]
        assert join_size == pytest.approx(
            sum(n * right[k] for k, n in left.items()), rel=0.1, abs=10
        )


def test_join_size_of_large_tables_with_low_key_overlap(spark):
    assert (
        estimate_join_size(spark.range(200_000), spark.range(199_990, 400_000), "id")
        == 10
    )


def test_quantiles(spark, source):
    amounts_by_month = defaultdict(list)
    statement = f"WITH {TYPED_CTES} SELECT posted_at::DATE, amount FROM typed WHERE amount IS NOT NULL"
    for day, amount in run_sql(statement, source)[1]:
        amounts_by_month[day.replace(day=1)].append(amount)

    quantiles = sorted(approx_amount_quantiles(spark, source).collect())

    assert [row[:2] for row in quantiles] == [
        (month, pct)
        for month in sorted(amounts_by_month)
        for pct in (1, 25, 50, 75, 99)
    ]
    assert quantiles == sorted(
        quantiles, key=lambda row: (row.posted_month, row.amount)
    )
    for month, pct, count, amount in quantiles:
        assert (
            count == len(amounts_by_month[month]) and amount in amounts_by_month[month]
        )
        assert (
            sum(x < amount for x in amounts_by_month[month])
            <= count * (pct + 0.5) / 100 + 1
        )
        assert (
            sum(x <= amount for x in amounts_by_month[month])
            >= count * (pct - 0.5) / 100 - 1
        )


def test_quantile_preserves_decimal_value_beyond_double_precision(spark):
    amounts = [Decimal(f"{n}234567890123456.7891") for n in (1, 2, 3)]
    df = summary_table(
        spark, [(1, amount) for amount in amounts], "key int, amount decimal(20,4)"
    )
    assert group_quantiles(df, "key", "amount", [50]).first().amount == amounts[1]
