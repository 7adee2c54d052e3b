import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from plumbledger.llm import reports
from plumbledger.llm.simhash import (
    find_hamming_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from plumbledger.operators.frames import summary_table
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_text,
    read_table_rows,
    words_of,
)


def fingerprint(text):
    words = words_of(text)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(num_nodes, edges):
    parent = list(range(num_nodes))

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def brute_force_components(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    distances = np.bitwise_count(fingerprints[:, None] ^ fingerprints)
    return find_connected_components(
        len(fingerprints), np.argwhere(distances <= radius)
    )


def test_report_matches_brute_force(spark, sample):
    docs = sorted(read_table_rows(sample), key=lambda doc: doc["doc_id"])
    fingerprints = [fingerprint(doc["text"]) for doc in docs]
    expected = {
        doc["doc_id"]: (doc["doc_id"], f"{bits:016x}", docs[root]["doc_id"])
        for doc, bits, root in zip(
            docs, fingerprints, brute_force_components(fingerprints, 2)
        )
    }
    assert index_by_id(reports.near_duplicates(spark, sample)) == expected


def test_edge_case_and_very_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 70_000), "same " * 70_000]
    results = index_by_id(near_duplicate_groups(make_documents_df(spark, texts)))
    assert [results[n].fingerprint % 2**64 for n in range(len(texts))] == [
        *map(fingerprint, texts)
    ]
    assert [results[n].component_id for n in range(4)] == [0, 0, 0, 3]


@pytest.mark.parametrize(
    "radius, tile_size", [(0, 4), (2, 1), (2, 16), (3, 4), (2, 1024)]
)
def test_tiling_preserves_connectivity_of_chains_and_dense_clusters(
    spark, no_broadcast, radius, tile_size
):
    rng = random.Random(radius)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([fingerprints[5], rng.choice(fingerprints), fingerprints[-1]])
            ^ flip_mask
        )
    fingerprints = sorted(set(fingerprints))
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = summary_table(spark, zip(signed * 2), "fingerprint long")
    edges = [
        map(signed.index, edge)
        for edge in find_hamming_edges(fingerprints_df, radius, tile_size).collect()
    ]
    assert find_connected_components(
        len(fingerprints), edges
    ) == brute_force_components(fingerprints, radius)


def test_keeps_one_row_per_group_with_conflicting_columns(spark, no_broadcast):
    a, b, c, d = (generate_text(seed, 200) for seed in range(4))
    rows = [
        (5, a),
        (5, a),
        (9, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (7, c),
        (7, d),
    ]
    rows += [(3, None), (4, "")]
    conflicting_columns = dict.fromkeys(
        ["identity", "row", "group", "fingerprint", "_salt"], F.lit(1)
    )
    docs_df = summary_table(spark, rows, "doc_id long, text string").withColumns(
        conflicting_columns
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(5, a), (None, b), (7, c), (7, d), (3, None)]
    assert sorted((row[:2] for row in deduplicated_df.collect()), key=str) == sorted(
        expected, key=str
    )
    component_ids = sorted(
        str(row.component_id) for row in near_duplicate_groups(docs_df).collect()
    )
    assert component_ids == [*"33555577", "None", "None"]


def test_texts_are_shuffled_once(spark, sample, no_broadcast):
    deduplicated_df = drop_near_duplicates(
        spark.read.parquet(f"{sample}/documents.parquet")
    )
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("documents.parquet") <= 1 and plan.count("Exchange") == 2


def test_empty_table(spark):
    assert near_duplicate_groups(summary_table(spark, [], DOCUMENT_SCHEMA)).count() == 0
