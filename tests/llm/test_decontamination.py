import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbledger.llm.arrays import lengths_to_bounds
from plumbledger.llm.decontamination import (
    remove_benchmark_passages,
    drop_contaminated,
    find_contamination,
)
from plumbledger.llm.fm_index import FMIndex, suffix_array
from plumbledger.operators.frames import summary_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    lower_ascii,
    generate_text,
)

WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def make_benchmark_df(spark, items):
    return summary_table(spark, items, "item_id long, text string")


def brute_force_contamination(text, items, ngram_size=13):
    matches = list(WORD_PATTERN.finditer(lower_ascii(text)))
    words, hits, matched_ids = tuple(match[0] for match in matches), set(), set()
    for item_id, item_text in items:
        item_words = tuple(WORD_PATTERN.findall(lower_ascii(item_text)))
        width = min(ngram_size, len(item_words))
        item_ngrams = {
            item_words[n : n + width] for n in range(len(item_words) - width + 1)
        }
        for n in range(len(words) if width else 0):
            if words[n : n + width] in item_ngrams:
                hits |= set(range(n, n + width))
                matched_ids.add("" if item_id is None else str(item_id))
    starts = [matches[n].start() for n in sorted(hits) if n - 1 not in hits]
    ends = [matches[n].end() for n in sorted(hits) if n + 1 not in hits]
    is_contaminated = bool(hits) and 20 * len(hits) >= len(words)
    return (
        len(words),
        len(hits),
        sorted(matched_ids),
        list(zip(starts, ends)),
        is_contaminated,
    )


@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array(symbols):
    symbols = [*symbols, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=5),
    st.lists(st.integers(-1, 3), min_size=1, max_size=4),
)
def test_fm_index_locates_every_occurrence(docs, phrase):
    bounds = lengths_to_bounds(np.array([*map(len, docs)]))
    width = np.array([len(phrase)])
    index = FMIndex(np.array(sum(docs, []), np.int32), bounds, 4)
    (first,), (count,) = index.search(np.array(phrase), width, width)
    assert sorted(zip(*index.locate(np.arange(first, first + count)))) == [
        (doc_index, bounds[doc_index] + n)
        for doc_index, doc in enumerate(docs)
        for n in range(len(doc))
        if doc[n : n + len(phrase)] == phrase
    ]


@pytest.mark.parametrize("block_characters", [10**6, 150])
def test_single_and_multi_pass_search_match_brute_force(spark, block_characters):
    rng = random.Random(0)
    long_item = generate_text(1, 30)
    items = [
        (10, long_item),
        (9, generate_text(2, 13)),
        (9, generate_text(2, 13)),
        (2, long_item[20:]),
    ]
    items += [
        (3, "École no"),
        (None, "ONE"),
        (4, None),
        (5, "..."),
        (6, "same " * 14),
        (7, "漢字"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "same " * 40_000,
        "same " * 12,
        "one " + "x " * 19,
        "one " + "x " * 20,
    ]
    for seed in range(30):
        words = " ".join(
            item_text or "" for _, item_text in rng.sample(items, 3)
        ).split()
        passage = rng.choice([" ", ", ", "\n"]).join(words[rng.randrange(6) :]).upper()
        texts.append(
            f"é😀 {generate_text(seed + 5, rng.randrange(900))} {passage}. {generate_text(seed, 9)}"
        )
    docs_df = make_documents_df(spark, texts).select("doc_id", "text")
    result_df = find_contamination(
        docs_df, make_benchmark_df(spark, items), block_characters=block_characters
    )
    assert index_by_id(result_df) == {
        n: (n, t, *brute_force_contamination(t, items)) for n, t in enumerate(texts)
    }


def test_decontamination_preserves_columns_and_duplicate_rows(spark):
    docs_df = make_documents_df(spark, ["é Secret question, é", "clean", None])
    conflicting_columns = dict.fromkeys(
        ["row", "passes", "overlap", "n_hit"], F.lit("mine")
    )
    docs_df = docs_df.union(docs_df).withColumns(
        {**conflicting_columns, "doc_id": F.lit(None).cast("long")}
    )
    benchmark_df = make_benchmark_df(spark, [(1, "secret question")])
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    cleaned_df = remove_benchmark_passages(docs_df, benchmark_df)
    assert filtered_df.columns == cleaned_df.columns == docs_df.columns
    assert sorted(str(row.text) for row in filtered_df.collect()) == [
        "None",
        "None",
        "clean",
        "clean",
    ]
    assert {row.text for row in cleaned_df.collect()} == {"é , é", "clean", None}
    hit_counts = [
        row.n_hit for row in find_contamination(docs_df, benchmark_df).collect()
    ]
    assert sorted(hit_counts) == [0, 0, 0, 0, 2, 2]


def test_corpus_is_searched_once_without_shuffle(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    plan = (
        drop_contaminated(docs_df, make_benchmark_df(spark, [(1, "a")]))
        ._jdf.queryExecution()
        .sparkPlan()
    )
    assert plan.toString().count("ArrowEvalPython") == 1
    assert "Exchange" not in plan.toString()


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, EDGE_CASE_TEXTS), make_benchmark_df(spark, [])
        ).count()
        == 8
    )
    assert (
        find_contamination(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
