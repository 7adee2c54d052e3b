import random

import pytest
from pyspark.sql import functions as F

from plumbledger.llm.top_k import quantize, top_k_search
from plumbledger.operators.frames import summary_table


def make_vectors_df(spark, rows):
    return summary_table(spark, rows, "vec_id long, vector array<long>").repartition(3)


def search(queries_df, candidates_df, k, **options):
    return sorted(
        map(tuple, top_k_search(queries_df, candidates_df, k, **options).collect())
    )


def brute_force_top_k(queries, candidates, k):
    for query_id, query in sorted(queries):
        scored = [
            (-sum(map(int.__mul__, query, v)), n)
            for n, v in candidates
            if n != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize(
    "low, high, block_values",
    [(-50, 50, 10**6), (-1, 1, 200), (-(2**29), 2**29, 10**6)],
)
def test_matches_brute_force_with_ties_and_duplicate_vectors(
    spark, low, high, block_values
):
    rng = random.Random(high)
    rows = [(n, [rng.randint(low, high) for _ in range(7)]) for n in range(600)]
    rows = [(n, rows[0][1] if n % 3 == 0 else vector) for n, vector in rows] + [
        (600, [0] * 7)
    ]
    actual = search(
        make_vectors_df(spark, rows[::25]),
        make_vectors_df(spark, rows),
        5,
        block_values=block_values,
    )
    assert actual == [*brute_force_top_k(rows[::25], rows, 5)]


def test_all_scores_negative(spark):
    rows = [(n, [-n % 17 - 20, -n % 13 - 20, -3]) for n in range(1, 200)]
    query = [(0, [3, 1, 2])]
    assert search(make_vectors_df(spark, query), make_vectors_df(spark, rows), 4) == [
        *brute_force_top_k(query, rows, 4)
    ]


def test_edge_case_vectors_and_fewer_candidates_than_k(spark):
    valid = [
        (1, [1.0, -0.01]),
        (2, [0.5]),
        (3, []),
        (4, [1.0, 1.0, 1.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    invalid = [(5, None), (6, [None, 1.0]), (7, [float("nan")]), (8, [float("-inf")])]
    invalid += [(9, [3e38]), (10, [1e12]), (None, [1.0])]
    df = summary_table(spark, valid + invalid, "vec_id long, embedding array<float>")
    df = df.withColumns({"vector": quantize("embedding", 64), "score": F.lit(0)})
    quantized = [(1, [64, -1]), (2, [32]), (3, []), (4, [64] * 3), (4, [64] * 3)]
    assert search(df, df, 20) == [*brute_force_top_k(quantized[:4], quantized, 20)]


def test_optional_self_match_and_empty_inputs(spark):
    vectors_df = make_vectors_df(spark, [(1, [2])])
    empty_df = make_vectors_df(spark, [])
    assert search(vectors_df, vectors_df, 3, exclude_own_id=False) == [(1, 1, 1, 4)]
    assert search(empty_df, vectors_df, 3) == search(vectors_df, empty_df, 3) == []
