"""Tests for the similarity join. All texts and company names are synthetic."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from plumbledger.operators.frames import summary_table
from plumbledger.operators.similarity_join import SimilarityJoin
from tests.support.models import find_all_similar_pairs, find_connected_components


def generate_near_duplicates(seed: int, families: int = 60) -> dict[int, str]:
    """Generate groups of randomly edited near-duplicates across all length ranges, keyed by ID."""
    rng = random.Random(seed)
    texts = ["", "", "a", "a", "ab", "😀a😀", "😀😀", "a" * 300, "a" * 320]
    for _ in range(families):
        alphabet = rng.choice(
            ["ab", "abcdef", "abcdefghijklmnopqrstuvwxyz", "가나다라마바사아자차 "]
        )
        length = rng.choice([*range(2, 14), 20, 29, 31, 33, 47, 70, 130, 230])
        original = rng.choices(alphabet, k=length)
        for _ in range(4):
            variant = list(original)
            for _ in range(rng.randint(0, length // 3 + 1)):
                position = rng.randint(0, len(variant))
                variant[position : position + rng.randint(0, 1)] = rng.choices(
                    alphabet + "#", k=rng.randint(0, 2)
                )
            texts.append("".join(variant))
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


def make_similarity_join(
    spark, texts: dict[int, str], threshold: float, **options
) -> SimilarityJoin:
    df = summary_table(spark, texts.items(), "id bigint, text string")
    return SimilarityJoin(df, threshold, **options)


def collect_similar_pairs(
    spark, texts: dict[int, str], threshold: float, predicate=None, **options
) -> dict:
    pairs = (
        make_similarity_join(spark, texts, threshold, **options)
        .pairs(predicate)
        .collect()
    )
    scores = {(pair.id_a, pair.id_b): pair.score.exact for pair in pairs}
    assert len(scores) == len(pairs)
    return scores


@pytest.mark.parametrize(
    ("threshold", "depth"),
    [(0.78, None), (0.78, 4), (0.8, 1), (0.8, 3), (0.6, 2), (0.9, 5), (1.0, 3)],
)
def test_pairs_match_brute_force(spark, threshold, depth):
    texts = generate_near_duplicates(depth or 0)
    expected = find_all_similar_pairs(texts, threshold)
    assert expected
    assert collect_similar_pairs(spark, texts, threshold, depth=depth) == expected


def test_includes_pairs_at_threshold_and_length_limit(spark):
    base = "".join(chr(0xAC00 + index) for index in range(39))
    texts = {
        1: base,
        2: base + "x" * 22,
        3: base + "y" * 23,
        4: "p" * 11 + base,
        5: base + "q" * 11,
    }
    expected = find_all_similar_pairs(texts, 0.78)
    assert expected[1, 2] == expected[4, 5] == 0.78 and (1, 3) not in expected
    assert collect_similar_pairs(spark, texts, 0.78) == expected


def test_tiling_skewed_signatures_preserves_all_pairs(spark):
    texts = generate_near_duplicates(8, families=20) | {
        1000 + n: f"가람솔건설산업{n % 40}" for n in range(90)
    }
    assert collect_similar_pairs(
        spark, texts, 0.78, tile_side=20
    ) == find_all_similar_pairs(texts, 0.78)


def test_incremental_join_returns_only_pairs_with_new_text(spark):
    texts = generate_near_duplicates(9)
    expected = find_all_similar_pairs(texts, 0.78)
    expected = {
        (a, b): score for (a, b), score in expected.items() if 0 in (a % 3, b % 3)
    }
    assert (
        collect_similar_pairs(spark, texts, 0.78, F.col("id") % 3 == 0, tile_side=20)
        == expected
    )


@pytest.mark.parametrize(
    ("count", "syllables_each"), [(800, 100), (300, 18), (200, 50)]
)
def test_unrelated_long_texts_are_pruned_before_python_scoring(
    spark, count, syllables_each
):
    rng = random.Random(5)
    syllables = [
        a + b + c for a in "bdghjkmnprst" for b in "aeiou" for c in ("", "k", "l", "ng")
    ]
    texts = {n: "".join(rng.choices(syllables, k=syllables_each)) for n in range(count)}
    assert make_similarity_join(spark, texts, 0.78).candidates().count() < 10


def test_matches_long_texts_regardless_of_rare_character_count(spark):
    rng, texts = random.Random(6), []
    for length, num_rare_chars in product(
        [195, 205, 300, 420], [0, 3, 16, 20, 26, 40, 90]
    ):
        original = rng.choices("abcdefgh", k=length)
        for n in range(num_rare_chars):
            original[(2 * n + 1) * length // (2 * num_rare_chars)] = chr(0xAC00 + n)
        for stride in (5, 7, 9, 12, 40, length):
            texts.append(
                "".join("#" if n % stride == 3 else c for n, c in enumerate(original))
            )
        texts += ["".join(original), "".join(original[: int(0.66 * length)])]
    texts = dict(zip(rng.sample(range(1000), len(texts)), texts))
    expected = find_all_similar_pairs(texts, 0.78)
    assert len(expected) > 150
    assert collect_similar_pairs(spark, texts, 0.78) == expected


def test_unrelated_latin_names_are_rarely_candidates(spark):
    rng = random.Random(3)
    syllables = [
        a + b + c for a in "bdghjkmnprst" for b in "aeiou" for c in ("", "k", "l", "ng")
    ]
    names = ["".join(rng.choices(syllables, k=4)) + "steel" for _ in range(3000)]
    candidates_df = make_similarity_join(
        spark, dict(enumerate(names)), 0.78, depth=4
    ).candidates()
    assert candidates_df.count() < 0.02 * 3000 * 2999 / 2


@pytest.mark.parametrize("tile_side", [20, 60, 2000])
def test_links_preserve_connected_components(spark, tile_side):
    texts = generate_near_duplicates(11, families=30)
    texts |= {
        1000 + n: f"{('가람솔건설산업', 'Nuribeol Tech ')[n % 2]}{n * n}"
        for n in range(150)
    }
    links = (
        make_similarity_join(spark, texts, 0.8, tile_side=tile_side).links().collect()
    )
    assert find_connected_components(texts, links) == find_connected_components(
        texts, find_all_similar_pairs(texts, 0.8)
    )


def test_rejects_out_of_range_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        collect_similar_pairs(spark, {}, 0)
