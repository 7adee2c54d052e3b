"""Helpers for comparing results as multisets of rows."""

import math

import duckdb

from plumbledger.sources.schemas import SCHEMAS


def collect_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def run_sql(query: str, source: str) -> tuple[list[str], list[tuple]]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual, expected) -> None:
    """Assert rows match in any order, with a tolerance for doubles as summation order can vary."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(df, query: str, source: str) -> None:
    columns, expected = run_sql(query, source)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected)


def _row_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if isinstance(value, str | int)]
    return exact_values, [(value is None, value) for value in row]


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
