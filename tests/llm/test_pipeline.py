import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from plumbledger.llm import reports
from plumbledger.llm.__main__ import main
from plumbledger.llm.recipe import read_corpus_table
from plumbledger.llm.token_files import read_token_files
from plumbledger.operators.frames import union_by_name, summary_table
from plumbledger.sources.workspace import materialize


@pytest.fixture
def small(data_dir):
    return str(data_dir / "sf0.001")


def test_every_stage_takes_effect_on_dirty_input(spark, small):
    docs_df = read_corpus_table(spark, small)
    edge_case_rows = [
        (1000, None),
        (1001, ""),
        (1002, "12 34"),
        (None, "the of and to in is that " * 20_000),
    ]
    dirty_df = union_by_name(
        [
            docs_df,
            docs_df,
            summary_table(spark, edge_case_rows, "doc_id long, text string"),
        ]
    )
    conflicting_columns = [
        "lang_pred",
        "identity",
        "row",
        "overlap",
        "contaminated",
        "size",
        "copies",
        "start",
    ]
    df, ids_per_stage = (
        dirty_df.withColumns(dict.fromkeys(conflicting_columns, F.lit("mine"))),
        [],
    )
    for name, stage in corpus_pipeline.STAGES:
        assert df.columns == [*docs_df.columns, *conflicting_columns]
        df = materialize(stage(spark, df, small), name)
        ids_per_stage.append(
            sorted((row.doc_id for row in df.select("doc_id").collect()), key=str)
        )
    (
        language_filtered_ids,
        deduplicated_ids,
        decontaminated_ids,
        mixed_ids,
        written_ids,
    ) = ids_per_stage

    assert set(language_filtered_ids) == {None, *range(200)}
    component_ids = {
        row.component_id for row in reports.near_duplicates(spark, small).collect()
    }
    assert (
        deduplicated_ids == sorted({None, *component_ids}, key=str)
        and len(component_ids) < 200
    )
    contamination_rows = reports.contamination(spark, small).collect()
    contaminated_ids = {row.doc_id for row in contamination_rows if row.contaminated}
    assert (
        set(decontaminated_ids)
        == set(deduplicated_ids) - contaminated_ids
        != set(deduplicated_ids)
    )
    assert set(mixed_ids) <= set(decontaminated_ids) and len(mixed_ids) > len(
        decontaminated_ids
    )
    assert written_ids == mixed_ids


def test_run_writes_readable_token_files(spark, small, tmp_path):
    index = corpus_pipeline.run(spark, small, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in index] == sorted(row.doc_id for row in index)
    assert [row.start for row in index] == [0] + [
        row.start + row.n_tokens for row in index[:-1]
    ]
    assert read_token_files(spark, str(tmp_path)).count() == len(index) > 200


def test_cli_writes_report(spark, small, tmp_path):
    main(["contamination", "--source", small, "--output", str(tmp_path / "report")])
    assert pq.read_table(tmp_path / "report").num_rows == 200


def test_empty_corpus(spark, small, tmp_path):
    for table in ("documents", "benchmark"):
        pq.write_table(
            pq.read_table(f"{small}/{table}.parquet")[:0], tmp_path / f"{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
