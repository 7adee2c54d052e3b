import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plumbledger.llm import reports
from plumbledger.llm.mixing import allocate_copies, assign_cyclic_weights, mix_sources
from plumbledger.operators.frames import summary_table
from tests.llm.corpus import DOCUMENT_SCHEMA, EDGE_CASE_TEXTS, read_table_rows, words_of


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(
            abs(row.copies - target / sizes[source]) < 1
            for row in source_rows
            if row.size
        )
        absolute_error = abs(sum(row.size * row.copies for row in source_rows) - target)
        assert absolute_error <= max(
            0.6 * max(row.size for row in source_rows), 0.002 * target
        )


def test_report_meets_targets_without_python_udfs(spark, sample):
    report_df = reports.source_mix(spark, sample)
    rows = report_df.collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc["doc_id"]: len(words_of(doc["text"])) for doc in read_table_rows(sample)
    }
    assert all(row.taken == row.size * row.copies <= 2 * row.size for row in rows)
    assert_meets_targets(rows)
    relative_errors = (
        report_df.groupBy("source", "target")
        .agg(F.sum("taken") / F.col("target") - 1)
        .collect()
    )
    assert max(abs(error) for _, _, error in relative_errors) < 0.03
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()


def test_allocation_handles_skew_and_is_deterministic_per_seed(spark, no_broadcast):
    rng = random.Random(0)
    sources = ["hot"] * 4 + ["Z", "a", "é", "😀", "\uffff", None]
    sizes = [40 if n % 3 == 0 else int(300 ** rng.random()) for n in range(6000)]
    rows = [(n, "w " * size, "en", rng.choice(sources)) for n, size in enumerate(sizes)]
    docs_df = summary_table(spark, rows, DOCUMENT_SCHEMA)
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    baseline = allocate_copies(docs_df, weights_df, 1.5, 2).collect()
    assert_meets_targets(baseline)
    assert set(
        allocate_copies(docs_df.repartition(5), weights_df, 1.5, 2).collect()
    ) == set(baseline)
    assert set(allocate_copies(docs_df, weights_df, 1.5, 2, seed=1).collect()) != set(
        baseline
    )


def test_sample_size_is_fixed_with_probability_proportional_to_size(spark):
    size = F.when(F.col("id") % 2 == 0, 64).otherwise(76)
    docs_df = spark.range(40_000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), size).alias("text"),
        F.lit("s"),
    )
    docs_df = docs_df.toDF("doc_id", "text", "source")
    weights_df = assign_cyclic_weights(docs_df, [1])
    sample_sizes = set()
    for seed in (0, 1):
        copies_by_size = (
            allocate_copies(docs_df, weights_df, 0.5, 2, seed)
            .groupBy("size")
            .sum("copies")
        )
        copies_by_size = dict(copies_by_size.collect())
        assert copies_by_size[76] / copies_by_size[64] == pytest.approx(
            76 / 64, rel=0.04
        )
        sample_sizes.add(sum(copies_by_size.values()))
    assert len(sample_sizes) == 1


def test_mix_sources_replicates_rows_as_allocated(spark):
    rows = [
        (n, text, None, "odd")
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [(20, None, None, "blank"), (None, "no id", None, None)] + [
        (21, "a b", "en", "a")
    ] * 2
    conflicting_columns = dict.fromkeys(
        ["size", "copies", "row", "target", "_salt"], F.lit("mine")
    )
    docs_df = summary_table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        conflicting_columns
    )
    weights_df = assign_cyclic_weights(docs_df, (5, 2, 1))
    allocations = allocate_copies(docs_df, weights_df, 1.5, 2).collect()
    assert len(allocations) == len(rows)
    assert_meets_targets(allocations)
    mixed_rows = mix_sources(docs_df, weights_df, 1.5, 2).collect()
    assert set(mixed_rows) <= set(docs_df.collect())
    expected = Counter(row.doc_id for row in allocations for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_rows) == expected


def test_meets_targets_with_mostly_duplicate_or_null_ids(spark):
    ids = [(n, 7, None)[n % 3] for n in range(900)]
    docs_df = summary_table(
        spark, [(n, "w " * 10, "en", "web") for n in ids], DOCUMENT_SCHEMA
    )
    weights_df = assign_cyclic_weights(docs_df, [1])
    allocations = allocate_copies(docs_df, weights_df, 1.5, 2).collect()
    assert Counter(row.copies for row in allocations) == {1: 450, 2: 450}
    mixed_rows = mix_sources(docs_df.repartition(5), weights_df, 1.5, 2).collect()
    expected = Counter(row.doc_id for row in allocations for _ in range(row.copies))
    assert Counter(row.doc_id for row in mixed_rows) == expected
    assert 400 < expected[7] < 500 and 400 < expected[None] < 500


def test_unweighted_sources_and_empty_table(spark):
    docs_df = summary_table(
        spark, [(1, "a b", "en", "x"), (2, "c", "en", "y")], DOCUMENT_SCHEMA
    )
    weights_df = summary_table(spark, [("x", 1.0)], "source string, weight double")
    assert [row.doc_id for row in mix_sources(docs_df, weights_df, 5, 3).collect()] == [
        1,
        1,
        1,
    ]
    assert mix_sources(docs_df.limit(0), weights_df, 1.5, 2).count() == 0
