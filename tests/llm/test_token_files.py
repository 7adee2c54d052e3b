import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plumbledger.llm import range_coder, recipe, reports
from plumbledger.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from plumbledger.llm.token_files import (
    read_token_file,
    read_token_files,
    write_token_files,
)
from plumbledger.llm.tokenization import tokenizer_path
from plumbledger.operators.frames import summary_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_table_rows,
)

RNG = np.random.default_rng(0)
STREAMS = {
    "empty": np.zeros(0, int),
    "one id": np.array([255]),
    "constant": np.full(3 * BLOCK_IDS, 7),
    "all different": np.arange(BLOCK_IDS + 1) * 255,
    "uniform": RNG.integers(0, 250_000, 20_000),
    "skewed": RNG.zipf(1.3, 200_000) % 50_000,
    "surprise after a long run": np.append([0] * 3000, RNG.integers(0, 50_000, 1096)),
}


def expected_index(rows):
    tokenizer = Tokenizer.from_file(tokenizer_path(recipe.OUTPUT_TOKENIZER))
    offset = 0
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        yield doc_id, offset, len(token_ids), zlib.crc32(
            np.array(token_ids, "<u4")
        ), token_ids
        offset += len(token_ids)


def sort_in_file_order(rows):
    def sort_key(row):
        text_hash = xxhash.xxh64_digest((row[1] or "").encode(), 42)
        return row[0] is not None, row[0], int.from_bytes(text_hash, signed=True)

    return sorted(rows, key=sort_key)


def write(docs_df, location, **options):
    tokenizer_file = tokenizer_path(recipe.OUTPUT_TOKENIZER)
    return write_token_files(docs_df, str(location), tokenizer_file, 2, **options)


def bits_per_id(token_ids):
    return 8 * sum(map(len, encode_blocks(token_ids))) / len(token_ids)


@pytest.mark.parametrize("name", STREAMS)
def test_round_trip(name):
    assert np.array_equal(decode_blocks(encode_blocks(STREAMS[name])), STREAMS[name])


def test_blocks_are_independent():
    blocks = encode_blocks(STREAMS["skewed"])
    third_block_ids = STREAMS["skewed"][2 * BLOCK_IDS :][:BLOCK_IDS]
    assert encode_blocks(third_block_ids) == blocks[2:3]
    assert np.array_equal(decode_blocks(blocks[2:3]), third_block_ids)


def test_encoding_is_independent_of_batch_size(monkeypatch):
    token_ids = STREAMS["skewed"][: 4 * BLOCK_IDS + 5]
    blocks = encode_blocks(token_ids)
    monkeypatch.setattr(range_coder, "_LANES_AT_ONCE", 3)
    monkeypatch.setattr(range_coder, "_LANES_IN_CACHE", 2)
    assert encode_blocks(token_ids) == blocks
    assert np.array_equal(decode_blocks(blocks), token_ids)


def test_each_context_order_improves_compression():
    skewed_ids = RNG.choice(4, BLOCK_IDS, p=[0.85, 0.05, 0.05, 0.05])
    assert bits_per_id(skewed_ids) < 1.3
    assert bits_per_id(np.resize(RNG.permutation(64), BLOCK_IDS)) < 0.8
    # All bigrams are equally frequent, so predicting the next ID requires an order-2 context.
    assert (
        bits_per_id(
            np.resize([0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3], BLOCK_IDS)
        )
        < 0.3
    )


@pytest.mark.parametrize("position", [0, 20, -200, -1])
def test_detects_corrupted_file(spark, tmp_path, position):
    (filename,) = (
        write(make_documents_df(spark, [generate_text(0, 500)]), tmp_path)
        .select("file")
        .first()
    )
    # Deliberately corrupt the file by flipping one bit.
    content = bytearray((tmp_path / filename).read_bytes())
    content[position] ^= 1
    (tmp_path / filename).write_bytes(content)
    with pytest.raises(CorruptBlockError):
        read_token_file(str(tmp_path / filename))


@pytest.mark.parametrize("kept_bytes", [0, 10, 30, -1])
def test_detects_truncated_file(spark, tmp_path, kept_bytes):
    (filename,) = (
        write(make_documents_df(spark, [generate_text(0, 500)]), tmp_path)
        .select("file")
        .first()
    )
    # Deliberately truncate the file.
    (tmp_path / filename).write_bytes((tmp_path / filename).read_bytes()[:kept_bytes])
    with pytest.raises(CorruptBlockError):
        read_token_file(str(tmp_path / filename))


def test_index_report_matches_reference_tokenizer(spark, sample):
    rows = sorted((doc["doc_id"], doc["text"]) for doc in read_table_rows(sample))
    actual = sorted(map(tuple, reports.token_file_index(spark, sample).collect()))
    assert actual == [entry[:4] for entry in expected_index(rows)]


def test_edge_case_rows_round_trip_in_order_across_files(spark, tmp_path):
    rows = [(None, "no id"), (-5, "negative"), *enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (20, "a"),
        (20, "a"),
        (20, "b"),
        (21, "long text " * 450_000),
        (21, "more " * 9),
    ]
    docs_df = summary_table(spark, rows[::-1], "doc_id long, text string")
    location = tmp_path / "with space"
    write(
        docs_df.withColumns({"start": F.lit(1), "part": F.lit(2)}),
        location,
        file_ids=10,
    )
    (location / "0000000-0000-abandoned.tokens").write_bytes(b"left by a lost executor")
    actual = read_token_files(spark, str(location)).orderBy("start").collect()
    assert [*map(tuple, actual)] == [*expected_index(sort_in_file_order(rows))]
    with pytest.raises(FileExistsError):
        write(docs_df, location)


def test_heavily_duplicated_row_is_written_by_multiple_tasks(spark, tmp_path):
    rows = [
        (n, generate_text(n, 5)) if n % 2 else (500, "the same") for n in range(1600)
    ]
    docs_df = summary_table(spark, rows, "doc_id long, text string").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = write(docs_df, tmp_path).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(file.n_docs for file in files) < 400
    actual = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [*map(tuple, actual)] == [*expected_index(sort_in_file_order(rows))]


def test_empty_table(spark, tmp_path):
    assert write(make_documents_df(spark, []), tmp_path).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
