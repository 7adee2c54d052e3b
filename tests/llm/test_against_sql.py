import duckdb
import pytest

from plumbledger.llm import reports, sql


@pytest.mark.parametrize(
    "report, statement",
    [
        (reports.nearest_vectors, sql.NEAREST_VECTORS),
        (reports.contamination, sql.CONTAMINATION),
    ],
    ids=["nearest_vectors", "contamination"],
)
def test_report_matches_reference_sql(spark, sample, report, statement):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
    expected = connection.sql(statement)
    actual = report(spark, sample)
    assert actual.columns == expected.columns
    assert sorted(map(tuple, actual.collect())) == sorted(expected.fetchall())
