"""Test every report on empty tables and tables with nulls, duplicates and conflicting columns."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from plumbledger.llm.__main__ import REPORTS

TABLES = ("documents", "benchmark", "embeddings", "pages")
CONFLICTING_COLUMNS = """fingerprint component_id n_tokens n_bytes pii spans score held_out vector rank place
    start size target weight taken items n_words host path rule verdict count draw row""".split()
ROWS = 30

# Reports that return one row per neighbour instead of one per input row.
ROW_COUNT_OVERRIDES = {"nearest_vectors": 2 * 20}


def write_tables(data_dir, output_dir, transform) -> str:
    for name in TABLES:
        table = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        pq.write_table(transform(table), output_dir / f"{name}.parquet")
    return str(output_dir)


def roughened(table: pa.Table) -> pa.Table:
    rows = table[:ROWS].to_pylist()
    rows_with_nulls = [
        row | {table.column_names[n % table.num_columns]: None}
        for n, row in enumerate(rows)
    ]
    table = pa.Table.from_pylist([*rows, *rows, *rows_with_nulls, {}], table.schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.repeat("mine", table.num_rows))
    return table


@pytest.mark.parametrize("report", REPORTS)
def test_nulls_duplicates_and_conflicting_columns(spark, data_dir, tmp_path, report):
    rows = report(spark, write_tables(data_dir, tmp_path, roughened)).collect()
    assert len(rows) == ROW_COUNT_OVERRIDES.get(report.__name__, 3 * ROWS + 1)
    assert not any("mine" in tuple(row) for row in rows)


@pytest.mark.parametrize("report", REPORTS)
def test_empty_tables(spark, data_dir, tmp_path, report):
    assert (
        report(
            spark, write_tables(data_dir, tmp_path, lambda table: table[:0])
        ).collect()
        == []
    )
