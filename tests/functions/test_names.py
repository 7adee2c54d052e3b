"""Tests for name normalization and similarity. All company names are fictional."""

import unicodedata
from difflib import SequenceMatcher

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbledger.functions.names import name_key
from plumbledger.functions.similarity import ratio, similarity
from tests.support.exports import evaluate_expression


def test_name_variants_normalize_to_same_key(spark):
    hangul = ["(주)가람건설", "가람건설(주)", "㈜ 가람 건설", "유한회사 가람건설\t"]
    hangul.append(unicodedata.normalize("NFD", "주식회사 가람건설"))
    latin = [
        "Garam E&C",
        "GARAM E and C",
        "Ｇａｒａｍ Ｅ＆Ｃ Co.,Ltd.",
        "garam-e&c, inc",
    ]
    assert set(evaluate_expression(spark, name_key, hangul)) == {"가람건설"}
    assert set(evaluate_expression(spark, name_key, latin)) == {"garameandc"}


def test_similar_company_names_keep_distinct_keys(spark):
    names = ["가람건설", "가람건설산업", "가람종합건설"]
    assert evaluate_expression(spark, name_key, names) == names


def test_name_key_edge_cases(spark):
    cases = {
        "Zinco Inc.": "zo",
        "Bemo Co., Ltd.": "bemoco",
        "Weiß": "weiss",
        "Société": "socit",
        "iltdnc": "",
        "linctd": "ltd",
        "サトリ": "",
        None: "",
    }
    assert evaluate_expression(spark, name_key, cases) == list(cases.values())


def test_similarity_is_asymmetric():
    assert (ratio("tide", "diet"), ratio("diet", "tide")) == (0.25, 0.5)
    assert (ratio("", ""), ratio("", "a")) == (1, 0)


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(
    st.text("abc😀", max_size=14),
    st.text("abc😀", max_size=14),
    st.sampled_from([0, 0.5, 0.8]),
)
def test_early_exit_does_not_change_score(a, b, threshold):
    score = SequenceMatcher(None, a, b).ratio()
    assert ratio(a, b, threshold) == (score if score >= threshold else None)


def test_display_score_is_rounded_from_binary_value(spark):
    def score_against_reference(name):
        return similarity(name, F.lit("abcdefghijklmnop"))

    scores = evaluate_expression(
        spark, score_against_reference, ["abcdefghijklm---", "-"]
    )
    assert list(map(tuple, scores)) == [(0.8125, 0.812), (0, 0)]
