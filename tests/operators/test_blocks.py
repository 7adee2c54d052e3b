"""Tests for short-text blocking and candidate generation. All names are synthetic."""

import random
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from plumbledger.operators.blocks import SHORT_TEXT, find_short_text_candidates
from plumbledger.operators.frames import summary_table
from plumbledger.operators.signatures import SignatureScheme
from plumbledger.operators.similarity_join import SimilarityJoin
from tests.support.models import find_all_similar_pairs, find_connected_components


def make_texts_df(spark, texts: dict[int, str]):
    return summary_table(spark, texts.items(), "id bigint, text string")


@pytest.fixture(scope="module")
def crowded() -> tuple[dict, dict]:
    """Return names and their similar pairs, using a small alphabet to force deep block searches."""
    rng = random.Random(2)
    names = ["".join(rng.choices("abcde", k=rng.randint(7, 12))) for _ in range(700)]
    names += [f"abcab dce {n:03d}" for n in range(300)] + ["", "", "a", "a\0", "a\0\0"]
    texts = dict(zip(rng.sample(range(-2000, 2000), len(names)), names))
    return texts, find_all_similar_pairs(texts, 0.8)


@pytest.mark.parametrize("block_rows", [150, 10_000])
def test_large_blocks_have_full_recall_with_or_without_splitting(
    spark, crowded, block_rows
):
    df = make_texts_df(spark, crowded[0]).withColumn("is_open", F.lit(True))
    expected = crowded[1]
    candidates_df = find_short_text_candidates(
        df, SignatureScheme.fit(df, 0.8, None), 2, block_rows
    )
    actual = {(row.id_a, row.id_b) for row in candidates_df.distinct().collect()}
    assert expected.keys() <= actual and len(actual) < 1.5 * len(expected)


def test_existing_names_in_large_blocks_pair_only_with_new_names(spark, crowded):
    texts, similar_pairs = crowded
    pairs = (
        SimilarityJoin(make_texts_df(spark, texts), 0.8)
        .pairs(F.col("id") % 9 == 0)
        .collect()
    )
    expected = sorted((a, b) for a, b in similar_pairs if 0 in (a % 9, b % 9))
    assert sorted((row.id_a, row.id_b) for row in pairs) == expected


def test_links_preserve_connected_components_in_large_blocks(spark, crowded):
    texts, expected = crowded
    links = SimilarityJoin(make_texts_df(spark, texts), 0.8).links().collect()
    assert find_connected_components(texts, links) == find_connected_components(
        texts, expected
    )


def test_finds_pairs_across_short_text_length_boundary(spark):
    base_text = "".join(chr(0xAC00 + n) for n in range(2 * SHORT_TEXT))
    texts = {length: base_text[:length] for length in range(38, 104)}
    pairs = SimilarityJoin(make_texts_df(spark, texts), 0.78).pairs().collect()
    scores = {(row.id_a, row.id_b): row.score.exact for row in pairs}
    assert scores == find_all_similar_pairs(texts, 0.78)


def test_blocks_per_name_do_not_grow_with_table_size(spark, crowded):
    df = make_texts_df(spark, crowded[0])
    small_scheme = SignatureScheme.fit(df, 0.8, None)
    counts = {
        character: count * 10_000
        for character, count in small_scheme.frequencies.items()
    }
    large_scheme = replace(
        small_scheme, size=small_scheme.size * 10_000, frequencies=counts, depth=6
    )
    assert large_scheme.blocks(df).count() == small_scheme.blocks(df).count()


def test_names_with_repeated_characters_are_searched_once_per_signature(spark):
    rng = random.Random(4)
    names = [
        "".join(rng.choices("ab", k=rng.randint(50, SHORT_TEXT))) for _ in range(30)
    ]
    texts = dict(enumerate(names + ["-" * length for length in range(40, SHORT_TEXT)]))
    pairs = SimilarityJoin(make_texts_df(spark, texts), 0.78).pairs().collect()
    assert {(row.id_a, row.id_b) for row in pairs} == find_all_similar_pairs(
        texts, 0.78
    ).keys()


def test_bucket_links_form_spanning_forest(spark):
    prefixes = ["garamsol steel", "nuribeol power", "한빛누리종합건설"]
    texts = dict(
        enumerate(f"{prefix} {n:02d}" for prefix in prefixes for n in range(40))
    )
    links = SimilarityJoin(make_texts_df(spark, texts), 0.8).links().collect()
    assert find_connected_components(texts, links) == find_connected_components(
        texts, find_all_similar_pairs(texts, 0.8)
    )
    assert len(links) == len(texts) - len(prefixes)


@pytest.mark.parametrize(
    ("names", "links"), [(["tide", "diet"], []), (["diet", "tide"], [(0, 1)])]
)
def test_links_are_scored_with_smaller_id_first(spark, names, links):
    assert (
        SimilarityJoin(make_texts_df(spark, dict(enumerate(names))), 0.5)
        .links()
        .collect()
        == links
    )


def test_block_shuffle_uses_narrow_rows_sorted_by_text(spark, crowded, capsys):
    df = make_texts_df(spark, crowded[0]).withColumn("is_open", F.col("id") % 2 == 0)
    find_short_text_candidates(
        df, SignatureScheme.fit(df, 0.8, None), 2, 10_000
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert re.findall(
        r"Input \[(\d+)\].*\nArguments: hashpartitioning\(block", plan
    ) == ["4"]
    assert re.search(r"\) Sort.*\n.*\nArguments: \[text#\d+ ASC", plan)
