from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbledger.llm import reports
from plumbledger.llm.arrays import lengths_to_bounds
from plumbledger.llm.language_id import (
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)
from plumbledger.llm.viterbi import viterbi
from plumbledger.operators.frames import summary_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    read_table_rows,
)

ENGLISH = (
    "the weather was fine and the children went with their mother through the old town"
)
GERMAN = (
    "das wetter war schön und die kinder gingen mit ihrer mutter durch die alte stadt"
)
RUSSIAN = "погода была хорошая и дети пошли с мамой по старому городу"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (RUSSIAN, "ru"),
        (None, "en"),
    ]
    return fit_language_profiles(
        summary_table(spark, [*rows, ("x", None)], "text string, lang string")
    )


@pytest.mark.parametrize("piece_length", [1, 2, 1024])
@settings(deadline=None)
@given(st.lists(st.lists(st.tuples(*[st.integers(-6, 0)] * 3), max_size=5), max_size=4))
def test_viterbi_finds_optimal_path(piece_length, doc_scores):
    def score_path(scores, path):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(word_scores[label] for word_scores, label in zip(scores, path))
            - 3 * switches
        )

    bounds = lengths_to_bounds(np.array([*map(len, doc_scores)], int))
    path = viterbi(
        np.array(sum(doc_scores, []), np.float32).reshape(-1, 3),
        bounds,
        3,
        piece_length,
    )
    for scores, (start, stop) in zip(doc_scores, pairwise(bounds)):
        best_score = max(
            score_path(scores, candidate)
            for candidate in product(range(3), repeat=len(scores))
        )
        assert score_path(scores, path[start:stop]) == best_score


def test_held_out_accuracy(spark, sample):
    results = index_by_id(reports.languages(spark, sample))
    held_out = [
        doc for doc in read_table_rows(sample) if results[doc["doc_id"]].held_out
    ]
    num_correct = sum(
        results[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out
    )
    assert 150 < len(held_out) < 250
    assert num_correct >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in results.values())


def test_mixed_language_text_is_labelled_by_span(spark, profiles):
    mixed_text = f"😀 {ENGLISH}. {GERMAN}, {GERMAN}! дети"
    loanword_text = f"{ENGLISH} schön {ENGLISH}"
    results = index_by_id(
        identify_languages(
            make_documents_df(spark, [mixed_text, loanword_text]), profiles
        )
    )
    spans = [
        (span.lang, mixed_text[span.start : span.end]) for span in results[0].lang_spans
    ]
    assert spans == [("en", ENGLISH), ("de", f"{GERMAN}, {GERMAN}"), ("ru", "дети")]
    assert results[0].lang_pred == "de" and 0.6 < results[0].lang_score < 0.7
    assert [span.lang for span in results[1].lang_spans] == ["en"]


def test_edge_case_texts(spark, profiles):
    texts = [*EDGE_CASE_TEXTS, "ελληνικά", "ъъъ", f"{GERMAN} " * 8000]
    docs_df = make_documents_df(spark, texts, partitions=11).withColumn(
        "lang_pred", F.lit("mine")
    )
    results = index_by_id(identify_languages(docs_df, profiles))
    assert [n for n in sorted(results) if results[n].lang_pred == "und"] == [0, 1, 2, 7]
    assert all(
        results[n].lang_score == 0 and not results[n].lang_spans for n in (0, 1, 2, 7)
    )
    predictions = [(results[n].lang_pred, results[n].lang_score) for n in (8, 9, 10)]
    assert predictions == [("en", 0), ("ru", 1), ("de", 1)]


def test_filter_keeps_rows_unchanged(spark, profiles):
    docs_df = make_documents_df(spark, [ENGLISH, GERMAN, None, "123", "ελληνικά"])
    docs_df = docs_df.union(docs_df).withColumn("lang_score", F.lit(-1))
    assert sorted(filter_by_language(docs_df, profiles).collect()) == sorted(
        docs_df.filter("doc_id < 2").collect()
    )
    assert filter_by_language(docs_df, profiles, languages=["de"]).count() == 2


def test_empty_profiles_and_empty_input(spark, profiles):
    empty_profiles = fit_language_profiles(make_documents_df(spark, []))
    assert (
        identify_languages(make_documents_df(spark, [ENGLISH]), empty_profiles)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        filter_by_language(make_documents_df(spark, [ENGLISH]), empty_profiles).count()
        == 0
    )
    assert identify_languages(make_documents_df(spark, []), profiles).collect() == []
