import json
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from plumbledger.llm import piece_cache, reports
from plumbledger.llm.token_counts import count_tokens
from plumbledger.llm.tokenization import PieceEncoder, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    generate_text,
    to_arrow_strings,
    read_table_rows,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u2028\u3000\u180e\u200b.,'<=>|!1²_éÀΣİ漢😀ª×\u0301\u0338",
    *[
        "  ",
        "\n\n",
        "'s",
        "'LL",
        "s",
        "re",
        "word",
        "The",
        "<|endoftext|>",
        "<|startoftext|>",
    ],
    *["\u2581", "<s>", "</s>"],
]


@cache
def library(name):
    if name == PIECE_BPE:
        return SentencePieceProcessor(model_file=tokenizer_path(name))
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def encoder(name):
    return PieceEncoder(name, Path(tokenizer_path(name)).read_bytes())


def encode_full_text(name, text):
    if name == PIECE_BPE:
        return library(name).encode(text or "")
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
@settings(max_examples=600, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_splitting_preserves_token_ids(name, texts):
    ids, bounds = encoder(name).ids(to_arrow_strings(texts))
    expected = [encode_full_text(name, text) for text in texts]
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == expected
    assert encoder(name).lengths(to_arrow_strings(texts)).tolist() == [
        *map(len, expected)
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE, PIECE_BPE])
def test_splitting_preserves_token_ids_across_code_points(name):
    text = "".join(f"a{c}. {c}\n\n" for c in map(chr, range(0x3100)))
    assert encoder(name).ids(to_arrow_strings([text]))[0].tolist() == encode_full_text(
        name, text
    )


def test_piece_cache_size_is_bounded(monkeypatch):
    for name, value in {"MAX_PIECES": 40, "MAX_IDS": 150, "_SLOTS": 16}.items():
        monkeypatch.setattr(piece_cache, name, value)
    small_cache_encoder = encoder.__wrapped__(BYTE_BPE)
    for text in (generate_text(seed, 3 * seed) for seed in range(20)):
        assert small_cache_encoder.ids(to_arrow_strings([text]))[
            0
        ].tolist() == encode_full_text(BYTE_BPE, text)
        assert small_cache_encoder.cache.size <= 100


def test_cache_distinguishes_pieces_with_long_common_prefix():
    for text in (
        "x" * n + suffix
        for n in range(20, 27)
        for suffix in ("", "\0", "\x17", "a", "b")
    ):
        assert encoder(BYTE_BPE).ids(to_arrow_strings([text]))[
            0
        ].tolist() == encode_full_text(BYTE_BPE, text)


def test_unsplittable_tokenizer_falls_back_to_full_text():
    config = json.loads(Path(tokenizer_path(BYTE_BPE)).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    config_json = json.dumps(config)
    text = "one, two.\nthree"
    ids, _ = PieceEncoder(BYTE_BPE, config_json.encode()).ids(to_arrow_strings([text]))
    assert ids.tolist() == Tokenizer.from_str(config_json).encode(text).ids


def test_sentencepiece_encodes_each_distinct_word_once():
    fresh_encoder = encoder.__wrapped__(PIECE_BPE)
    text = generate_text(0, 20_000)
    assert fresh_encoder.ids(to_arrow_strings([text]))[0].tolist() == encode_full_text(
        PIECE_BPE, text
    )
    assert fresh_encoder.cache.size == 1 + len(set(text.split()))


def test_sentencepiece_with_whitespace_removal_falls_back_to_full_text():
    # The appended protobuf field enables the normalizer's `remove_extra_whitespaces` option.
    model_proto = Path(tokenizer_path(PIECE_BPE)).read_bytes() + b"\x1a\x02\x20\x01"
    processor = SentencePieceProcessor(model_proto=model_proto)
    text = " one  two three "
    ids, _ = PieceEncoder(PIECE_BPE, model_proto).ids(to_arrow_strings([text]))
    assert ids.tolist() == processor.encode(text) != encode_full_text(PIECE_BPE, text)


def test_report_matches_reference_tokenizer(spark, sample):
    expected = {}
    for doc in read_table_rows(sample):
        num_tokens = len(encode_full_text(WORD_BPE, doc["text"]))
        expected[doc["doc_id"]] = (
            doc["doc_id"],
            len(doc["text"].encode()),
            num_tokens,
            num_tokens > 2048,
        )
    assert index_by_id(reports.token_counts(spark, sample)) == expected


def test_edge_case_long_and_duplicate_texts_with_conflicting_column(spark):
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, generate_text(0, 100_000), "x" * 50_000]
    )
    docs_df = docs_df.union(docs_df.withColumn("doc_id", F.lit(None))).withColumn(
        "n_tokens", F.lit("old")
    )
    results = count_tokens(docs_df, tokenizer_path(WORD_BPE), batch_bytes=64).collect()
    assert len(results) == 20
    for row in results:
        assert row.n_tokens == len(encode_full_text(WORD_BPE, row.text))
        assert row.n_bytes == len((row.text or "").encode())


def test_sentencepiece_model_and_empty_table(spark):
    path = tokenizer_path("piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=path)
    for row in count_tokens(make_documents_df(spark, EDGE_CASE_TEXTS), path).collect():
        assert row.n_tokens == len(processor.encode(row.text or ""))
    assert count_tokens(make_documents_df(spark, []), path).collect() == []
