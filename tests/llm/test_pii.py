"""Tests for PII detection and redaction. All names, addresses, numbers and secrets are fake."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbledger.llm import reports, skip_chain
from plumbledger.llm.pii import (
    find_pii,
    redact_pii,
    train_synthetic_pii_model,
    train_pii_model,
)
from plumbledger.llm.pii_examples import generate_annotated_example
from plumbledger.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    to_arrow_strings,
    read_table_rows,
)

FILLER = "and then the work went on as planned for a while. " * 20
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, match):
    digits = [*map(int, re.findall("[0-9]", match))]
    luhn_digits = [
        int("0246813579"[d]) if n % 2 else d for n, d in enumerate(reversed(digits))
    ]
    if kind == "ip":
        return max(map(int, match.split("."))) <= 255
    if kind == "card":
        return 16 <= len(digits) <= 19 and sum(luhn_digits) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def find_reference_spans(text):
    return [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_synthetic_pii_model(spark.read.parquet(f"{sample}/documents.parquet"))


def collect_pii_matches(spark, model, *texts):
    results = index_by_id(find_pii(make_documents_df(spark, texts), model))
    return [
        [(s.kind, t[s.start : s.end]) for s in results[n].pii]
        for n, t in enumerate(texts)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@._+-( é😀10",
                "a@b.c",
                "1.2.",
                "256",
                "0000255",
                "4111 1111 1111 1111",
                "5550100",
            ]
        ),
        max_size=20,
    ).map("".join)
)
def test_pattern_spans_match_reference_regexes(text):
    assert [
        span[1:] for span in find_pattern_spans(to_arrow_strings([text]))
    ] == find_reference_spans(text)


def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph():
    rng = np.random.default_rng(0)
    weights = skip_chain.Weights(
        rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)) / 2
    )
    for skip_edges, tolerance in [([(1, 4)], 1e-9), ([(0, 3), (0, 4)], 0.03)]:
        edges = [(slice(0, 3), slice(1, 4)), tuple(np.array(skip_edges).T)]
        exact = np.zeros((3, 5))
        for y in product(range(3), repeat=5):
            log_potential = (
                weights.features[range(5), y].sum()
                + weights.edges[0, y[:3], y[1:4]].sum()
            )
            log_potential += sum(weights.edges[1, y[a], y[b]] for a, b in skip_edges)
            exact[y, range(5)] += np.exp(log_potential)
        actual = skip_chain.marginals(skip_chain.Graph([np.arange(5)], edges), weights)
        assert np.abs(actual - exact / exact.sum(axis=0)).max() < tolerance


def test_report_keeps_every_pattern_match_and_adds_only_secrets(spark, sample):
    results = index_by_id(reports.personal_data(spark, sample))
    num_secrets = 0
    for doc in read_table_rows(sample):
        pattern_spans = [
            f"{kind}:{start}:{end}"
            for kind, start, end in find_reference_spans(doc["text"])
        ]
        secret_matches = re.finditer(r'(?:password=|token = ")(\w+)', doc["text"])
        secret_spans = [
            f"secret:{match.start(1)}:{match.end(1)}" for match in secret_matches
        ]
        counts = [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        ]
        digest = hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        assert results[doc["doc_id"]][1:] == (
            *counts,
            digest,
            ",".join(pattern_spans + secret_spans),
        )
        num_secrets += len(secret_spans)
    assert num_secrets > 10


def test_skip_edges_propagate_labels_to_distant_and_similar_mentions(spark, model):
    mentions = f"{FILLER} we met Okafor there {FILLER} and OKAFOR again, near Lisbon"
    with_title, without_title = collect_pii_matches(
        spark, model, f"{mentions} with Dr. Okafor today", mentions
    )
    assert with_title == [("name", "Okafor"), ("name", "OKAFOR"), ("name", "Okafor")]
    assert without_title == []
    linear_chain_model = model._replace(
        edges=model.edges * np.float32([1, 0, 0])[:, None, None]
    )
    assert (
        len(
            collect_pii_matches(
                spark, linear_chain_model, f"{mentions} with Dr. Okafor today"
            )[0]
        )
        <= 1
    )


def test_held_out_precision_and_recall(spark, sample, model):
    base_texts = [
        doc["text"]
        for doc in read_table_rows(sample)
        if not re.search("[0-9]", doc["text"])
    ]
    base_texts = [text for text in base_texts if 1000 < len(text) < 2500]
    examples = [
        generate_annotated_example(text, 10_000 + n)
        for n, text in enumerate(base_texts)
    ]
    schema = "text string, pii array<struct<kind: string, start: long, end: long>>"
    annotated_df = spark.createDataFrame(
        [*examples[60:], (None, None), ("plain", None)], schema
    )
    supervised_model = train_pii_model(annotated_df.withColumn("doc_id", F.lit(0)))
    expected = {
        (n, *span) for n, (_, spans) in enumerate(examples[:60]) for span in spans
    }
    for weights, threshold in [(model, 0.9), (supervised_model, 0.8)]:
        rows = find_pii(
            make_documents_df(spark, [text for text, _ in examples[:60]]), weights
        ).collect()
        predicted = {(row.doc_id, *span) for row in rows for span in row.pii}
        assert len(predicted & expected) >= threshold * max(
            len(predicted), len(expected)
        )


def test_edge_case_and_very_long_texts(spark, model):
    long_texts = [
        "a" * 500_000 + " x@y.zz",
        "1" * 200_000 + " 1.2.3.4",
        "That " * 100_000,
    ]
    matches = collect_pii_matches(spark, model, *EDGE_CASE_TEXTS, *long_texts)
    assert matches == [[]] * 8 + [[("email", "x@y.zz")], [("ip", "1.2.3.4")], []]


def test_redaction_preserves_rows_and_columns(spark, model):
    docs_df = make_documents_df(
        spark, ["😀 write to Mrs. Lindqvist at 12 Harbour Road or a@b.example", None]
    )
    docs_df = docs_df.union(docs_df).withColumns(
        {"pii": F.lit(1), "doc_id": F.lit(None).cast("long")}
    )
    redacted_df = redact_pii(docs_df, model)
    assert redacted_df.columns == docs_df.columns
    expected = ["None"] * 2 + ["😀 write to Mrs. <name> at <address> or <email>"] * 2
    assert sorted(str(row.text) for row in redacted_df.collect()) == expected


def test_empty_table(spark):
    empty_df = make_documents_df(spark, [])
    assert find_pii(empty_df, train_synthetic_pii_model(empty_df, 50)).collect() == []
