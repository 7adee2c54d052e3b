import re

from hypothesis import given
from hypothesis import strategies as st

from plumbledger.llm.batches import byte_slices
from plumbledger.llm.pii_features import token_classes
from plumbledger.llm.spans import replace_spans
from plumbledger.llm.words import split_by_class, split_words
from tests.llm.corpus import to_arrow_strings, words_of

ALPHANUMERIC = token_classes()


@given(st.lists(st.text(max_size=40), max_size=20), st.integers(1, 60))
def test_byte_slices_cover_every_row_once_with_bounded_size(texts, limit):
    batches = [
        texts[row_slice] for row_slice in byte_slices(to_arrow_strings(texts), limit)
    ]
    assert sum(batches, []) == texts
    assert all(
        len("".join(filter(None, batch)).encode()) <= limit + 160 for batch in batches
    )


@given(st.lists(st.text("aB é\t\n\u00a0😀", max_size=12), max_size=6))
def test_split_words_matches_regex_on_sliced_batch(texts):
    words = split_words(to_arrow_strings(["skipped", *texts])[1:])
    tokens = [word.decode() for word in words.spelled.to_pylist()]
    assert [tokens[a:b] for a, b in zip(words.bounds, words.bounds[1:])] == [
        *map(words_of, texts)
    ]


@given(st.lists(st.text("aB1 é.😀漢", max_size=12), max_size=6))
def test_split_by_class_returns_code_point_offsets(texts):
    words = split_by_class(to_arrow_strings(texts), ALPHANUMERIC)
    joined = "".join(texts)
    expected = [word for text in texts for word in re.findall(r"\w+", text)]
    assert words.spelled.to_pylist() == expected
    assert [joined[a:b] for a, b in zip(words.starts, words.ends)] == expected


def test_overlapping_spans_are_replaced_once(spark):
    rows = [
        ("😀abcdef", [("y", 3, 6), ("x", 1, 4)]),
        (None, [("x", 0, 1)]),
        ("kept", None),
    ]
    annotated_df = spark.createDataFrame(
        rows, "text string, spans array<struct<kind: string, start: long, end: long>>"
    )
    results = annotated_df.select(replace_spans("text", "spans", "<{kind}>")).collect()
    assert [text for (text,) in results] == ["😀<x>f", None, "kept"]
