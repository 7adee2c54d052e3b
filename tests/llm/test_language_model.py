import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plumbledger.llm import elias_fano, reports, shared_files
from plumbledger.llm.language_model import (
    BIGRAM_PRIOR,
    COMMON_WORDS,
    TRIGRAM_PRIOR,
    score_documents,
    train_language_model,
)
from plumbledger.llm.ngram_trie import STEPS_PER_DECADE, TrieLevel, build_level
from plumbledger.operators.frames import summary_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_text,
    read_table_rows,
    words_of,
)

END_TOKEN = " "


class ReferenceModel:
    """Reference implementation of the smoothed trigram model using in-memory n-gram counts."""

    def __init__(self, texts, common_words=COMMON_WORDS):
        trigrams = (trigram for text in texts for trigram in self.trigrams(text))
        self.counts = Counter(trigram[n:] for trigram in trigrams for n in range(3))
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.tokens = sum(self.counts[word,] for word in self.words)
        self.rare = self.tokens // common_words

    @staticmethod
    def trigrams(text):
        tokens = [END_TOKEN, END_TOKEN, *words_of(text), END_TOKEN]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def unigram(self, w):
        return (self.counts[w,] + 0.1) / (self.tokens + 0.1 * (len(self.words) + 1))

    def fraction(self, u, v, w):
        counts = self.counts
        trigram_weight = (
            (v != END_TOKEN)
            * (max(counts[v,], self.rare) + BIGRAM_PRIOR)
            / TRIGRAM_PRIOR
        )
        mass = (
            self.unigram(w)
            + (counts[v, w] + trigram_weight * counts[u, v, w]) / BIGRAM_PRIOR
        )
        return mass, 1 / (
            1 + (counts[v,] + trigram_weight * counts[u, v]) / BIGRAM_PRIOR
        )

    def figures(self, text):
        trigrams = self.trigrams(text)
        factors = (factor for trigram in trigrams for factor in self.fraction(*trigram))
        quantized_log_prob = sum(
            round(math.log10(factor) * STEPS_PER_DECADE) for factor in factors
        )
        return (
            len(trigrams),
            sum(self.counts[w,] > 0 for _, _, w in trigrams),
            self.tokens,
            pytest.approx(
                sum(math.log10(self.unigram(w)) for _, _, w in trigrams), rel=1e-8
            ),
            min(quantized_log_prob / STEPS_PER_DECADE, 0),
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 300) | st.integers(0, 2**45), max_size=300),
    st.lists(st.integers(0, 400) | st.integers(0, 2**46), max_size=20),
)
def test_elias_fano_access_and_successor(values, queries):
    values, queries = np.array(sorted(values), np.int64), np.array(
        queries + values, np.int64
    )
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert np.array_equal(sequence.get(np.arange(len(sequence))), values)
    index, is_equal = sequence.successor(queries)
    assert np.array_equal(index, np.searchsorted(values, queries))
    assert np.array_equal(is_equal, np.isin(queries, values))


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 8, 10_000))
    assert 64 * len(elias_fano.encode(values)) / len(values) < 10.1


@settings(deadline=None)
@given(st.sets(st.tuples(st.integers(0, 5), st.integers(0, 9))))
def test_trie_lookup_is_scoped_to_parent_node(nodes):
    nodes = sorted(nodes)
    parents, words = np.array(nodes, np.int64).reshape(-1, 2).T
    queries = [(parent, word) for parent in range(6) for word in range(25)]
    indices = TrieLevel(build_level(parents, 6, words)).find(*np.array(queries).T)
    assert indices.tolist() == [
        nodes.index(node) if node in nodes else -1 for node in queries
    ]


def test_smoothed_probabilities_sum_to_one():
    model = ReferenceModel(
        [generate_text(seed, 50, 12) for seed in range(20)] + [""], common_words=10
    )
    for context in [
        (END_TOKEN, END_TOKEN),
        (END_TOKEN, "w1"),
        ("w1", "w2"),
        ("w1", "w9"),
        ("new", "w1"),
        ("a", "b"),
    ]:
        total = sum(
            math.prod(model.fraction(*context, w)) for w in [*model.words, "unknown"]
        )
        assert total == pytest.approx(1)


def test_report_matches_reference_model(spark, sample):
    docs = {doc["doc_id"]: doc["text"] for doc in read_table_rows(sample)}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 10 == 0 for doc_id in docs}
    model = ReferenceModel(
        text for doc_id, text in docs.items() if not held_out[doc_id]
    )
    expected = {n: (n, held_out[n], *model.figures(text)) for n, text in docs.items()}
    assert index_by_id(reports.language_model_scores(spark, sample)) == expected


@pytest.mark.parametrize("shard_tokens", [10**6, 5000])
def test_rare_words_skewed_bigrams_and_edge_cases_across_shard_sizes(
    spark, tmp_path, shard_tokens
):
    skewed_text = " ".join(f"x{n} of the" for n in range(12_000))
    train_texts = [
        *EDGE_CASE_TEXTS,
        skewed_text,
        "same " * 40_000,
        *(generate_text(seed, 500) for seed in range(40)),
    ]
    texts = [
        *train_texts,
        generate_text(99, 3000),
        "never seen of the",
        "of the of the",
    ]
    train_language_model(
        make_documents_df(spark, train_texts), str(tmp_path), 500, shard_tokens
    )
    model = ReferenceModel(train_texts, 500)
    results = index_by_id(
        score_documents(make_documents_df(spark, texts), str(tmp_path))
    )
    assert results == {n: (n, *model.figures(text)) for n, text in enumerate(texts)}

    tries = [shared_files.map_arrays(str(path)) for path in tmp_path.glob("trie-*")]
    trigrams_per_shard = [len(trie["3.probability"]) for trie in tries]
    assert max(trigrams_per_shard) < 1.6 * np.mean(trigrams_per_shard)
    assert not any(array.flags.owndata for trie in tries for array in trie.values())


def test_word_order_affects_score_and_duplicate_ids_are_scored_independently(
    spark, tmp_path
):
    rng = random.Random(0)
    phrases = [generate_text(seed, 6) for seed in range(30)]
    *train_texts, fluent = (" ".join(rng.choices(phrases, k=40)) for _ in range(100))
    shuffled = " ".join(rng.sample(fluent.split(), 240))
    train_language_model(make_documents_df(spark, train_texts), str(tmp_path))
    rows = [(0, fluent), (1, shuffled), (None, None)]
    docs_df = summary_table(spark, rows, "doc_id long, text string").withColumn(
        "score", F.lit(1)
    )
    results = index_by_id(score_documents(docs_df, str(tmp_path)))
    assert (
        results[1].score
        < results[1].base_score
        == results[0].base_score
        < results[0].score
    )

    metrics_by_text = {text: results[doc_id][1:] for doc_id, text in rows}
    rows += [(-2, fluent), (-2, fluent), (-2, shuffled), (None, fluent), (None, None)]
    rescored_df = score_documents(
        summary_table(spark, rows, "doc_id long, text string"), str(tmp_path)
    )
    assert Counter(map(tuple, rescored_df.collect())) == Counter(
        (n, *metrics_by_text[text]) for n, text in rows
    )
    with pytest.raises(FileExistsError):
        train_language_model(docs_df, str(tmp_path))


def test_empty_tables(spark, tmp_path):
    train_language_model(make_documents_df(spark, []), str(tmp_path))
    assert score_documents(make_documents_df(spark, []), str(tmp_path)).count() == 0
    assert score_documents(
        make_documents_df(spark, ["a b"]), str(tmp_path)
    ).first() == (0, 3, 0, 0, 0, 0)
