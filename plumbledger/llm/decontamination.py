"""Detect benchmark contamination in training documents.

Each task splits its documents into shards, builds an FM-index per shard, and searches it for every
benchmark window (word n-gram). The corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.llm.arrays import run_start_mask, concat_ranges, run_bounds
from plumbledger.llm.batches import (
    to_list_array,
    to_struct_array,
    text_bytes,
    make_text_udf,
    sanitize_text,
)
from plumbledger.llm.fm_index import FMIndex
from plumbledger.llm.spans import replace_spans
from plumbledger.llm.words import NON_PUNCTUATION, Words, split_words
from plumbledger.sources.workspace import materialize

WINDOW_WORDS = 13
SHARD_BYTES = 2 << 20

# A document is contaminated if at least 1 / WORDS_PER_HIT of its words match the benchmark.
WORDS_PER_HIT = 20

# Limit on benchmark characters broadcast per pass over the corpus; may be exceeded by one item.
BLOCK_CHARACTERS = 8 << 20

_SPAN_SCHEMA = "struct<first: long, stop: long, start: long, end: long>"
_MATCHES_SCHEMA = (
    f"struct<n_words: long, items: array<string>, stretches: array<{_SPAN_SCHEMA}>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `items`, `spans` and `contaminated` columns to every document.

    Text is tokenized on ASCII punctuation and whitespace, with A-Z lowercased. A window is
    `window_words` consecutive words of a `benchmark` item (`item_id`, `text`), or the whole item
    if it is shorter. `n_hit` counts the words covered by any matching window, `spans` holds the
    merged matches as code point offsets, and `items` holds the sorted, distinct IDs of the
    matched items as strings.

    Null or blank text has no words in either input. A null item ID is reported as "". Duplicate
    items do not affect the result, and an empty benchmark flags no documents.
    """
    matches_df = _search(docs, benchmark, window_words, words_per_hit, block_characters)
    overlap_fields = matches_df.schema["overlap"].dataType.names
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in overlap_fields
    ]
    return matches_df.select(*passthrough_cols, "overlap.*")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    words_per_hit: int = WORDS_PER_HIT,
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    matches_df = _search(docs, benchmark, window_words, words_per_hit, BLOCK_CHARACTERS)
    return matches_df.filter(~F.col("overlap.contaminated")).select("row.*")


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows with the `spans` from `find_contamination` removed from their text."""
    matches_df = _search(docs, benchmark, window_words, WORDS_PER_HIT, BLOCK_CHARACTERS)
    cleaned_row = F.col("row").withField(
        "text", replace_spans("row.text", "overlap.spans")
    )
    return matches_df.select(cleaned_row.alias("row")).select("row.*")


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    words_per_hit: int,
    block_size: int,
) -> DataFrame:
    """Return each `row` of `docs` with its `overlap`, using one pass per benchmark block."""
    sc = docs.sparkSession.sparkContext
    matches_df = docs.select(F.struct("*").alias("row"), F.array().alias("passes"))
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_size)):
        broadcast_windows = sc.broadcast(_build_window_index(items, window_words))
        search_udf = make_text_udf(
            partial(_search_shard, broadcast_windows), _MATCHES_SCHEMA, SHARD_BYTES
        )
        matches_df = materialize(matches_df, "searched") if block_idx else matches_df
        matches_df = matches_df.withColumn(
            "passes", F.concat("passes", F.array(search_udf("row.text")))
        )
    # Exploding a single-element array stops the optimizer from rerunning the UDF per reference.
    matches_df = matches_df.withColumn("passes", F.explode(F.array("passes")))
    spans = F.col("passes")[0].stretches
    if block_idx:
        merge_udf = F.arrow_udf(_merge_span_lists, f"array<{_SPAN_SCHEMA}>")
        spans = merge_udf(F.flatten("passes.stretches"))
    n_words = F.col("passes")[0].n_words
    n_hit = F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.stop - span.first
    )
    overlap = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten("passes.items"))).alias("items"),
        F.transform(spans, lambda span: span.dropFields("first", "stop")).alias(
            "spans"
        ),
        ((n_hit > 0) & (words_per_hit * n_hit >= n_words)).alias("contaminated"),
    )
    return matches_df.select("row", overlap.alias("overlap"))


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_characters: int
) -> Iterator[list[tuple[str, str]]]:
    items_df = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), sanitize_text()
    )
    block, n_chars = [], 0
    for item_id, text in items_df.toLocalIterator():
        if n_chars >= block_characters:
            yield block
            block, n_chars = [], 0
        block.append((item_id, text))
        n_chars += len(item_id) + len(text) + 1
    yield block


def _build_window_index(items: list[tuple[str, str]], window_words: int) -> dict:
    """Index a block's distinct windows: end offset and length in words, plus source items."""
    words = split_words(
        pa.array([text for _, text in items], pa.string()), NON_PUNCTUATION
    )
    vocabulary, word_ids = words.distinct()
    word_counts = np.diff(words.bounds)
    window_sizes = np.minimum(word_counts, window_words)
    window_counts = np.where(word_counts > 0, word_counts - window_sizes + 1, 0)
    item_idx = np.repeat(np.arange(len(items)), window_counts)
    ends = concat_ranges(words.bounds[:-1] + window_sizes, window_counts)
    lengths = window_sizes[item_idx]
    ngram_columns = [
        np.where(offset < lengths, word_ids.take(ends - 1 - offset, mode="clip"), -1)
        for offset in range(window_words)
    ]
    order = np.lexsort([item_idx, *ngram_columns])
    order = order[
        run_start_mask(*(column[order] for column in [item_idx, *ngram_columns]))
    ]
    item_bounds = run_bounds(*(column[order] for column in ngram_columns))
    distinct_idx = order[item_bounds[:-1]]
    return {
        "vocabulary": vocabulary,
        "words": word_ids,
        "ends": ends[distinct_idx],
        "lengths": lengths[distinct_idx],
        "item_bounds": item_bounds,
        "items": item_idx[order],
        "item_ids": pa.array([item_id for item_id, _ in items], pa.string()),
    }


def _search_shard(shipped: Broadcast, texts: pa.Array) -> pa.Array:
    windows = shipped.value
    words = split_words(texts, NON_PUNCTUATION)
    vocabulary, word_ids = words.distinct()
    index = FMIndex(word_ids, words.bounds, len(vocabulary))

    shard_id_lookup = (
        pc.index_in(windows["vocabulary"], vocabulary).fill_null(-1).to_numpy()
    )
    start_rows, match_counts = index.search(
        shard_id_lookup[windows["words"]], windows["ends"], windows["lengths"]
    )
    window_idx = np.repeat(np.arange(len(match_counts)), match_counts)
    doc_idx, first_word = index.locate(concat_ranges(start_rows, match_counts))
    return to_struct_array(
        n_words=np.diff(words.bounds),
        items=_collect_matched_items(windows, doc_idx, window_idx, len(texts)),
        stretches=_build_spans(
            texts,
            words,
            doc_idx,
            first_word,
            first_word + windows["lengths"][window_idx],
        ),
    )


def _collect_matched_items(
    windows: dict, doc_idx: np.ndarray, window_idx: np.ndarray, n_docs: int
) -> pa.Array:
    doc_idx, window_idx = np.divmod(np.unique(doc_idx << 32 | window_idx), 1 << 32)
    starts = windows["item_bounds"][window_idx]
    counts = windows["item_bounds"][window_idx + 1] - starts
    pairs = (
        np.repeat(doc_idx, counts) << 32
        | windows["items"][concat_ranges(starts, counts)]
    )
    doc_idx, item_idx = np.divmod(np.unique(pairs), 1 << 32)
    return to_list_array(doc_idx, n_docs, windows["item_ids"].take(item_idx))


def _build_spans(
    texts: pa.Array,
    words: Words,
    doc_idx: np.ndarray,
    first_word: np.ndarray,
    end_word: np.ndarray,
) -> pa.Array:
    """Convert matches from shard-relative word offsets to merged, document-relative spans."""
    continuation_offsets = np.flatnonzero(text_bytes(texts)[0] & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)

    doc_word_offset = words.bounds[doc_idx]
    doc_char_offset = to_char_offsets(words.text_bounds[doc_idx])
    start, end = (
        to_char_offsets(np.stack([words.starts[first_word], words.ends[end_word - 1]]))
        - doc_char_offset
    )
    return _merge_spans(
        len(texts),
        doc_idx,
        first_word - doc_word_offset,
        end_word - doc_word_offset,
        start,
        end,
    )


def _merge_span_lists(stretches: pa.Array) -> pa.Array:
    fields = [field.to_numpy() for field in stretches.flatten().flatten()]
    return _merge_spans(
        len(stretches), stretches.value_parent_indices().to_numpy(), *fields
    )


def _merge_spans(n_docs: int, *columns: np.ndarray) -> pa.Array:
    """Merge overlapping or adjacent spans within each document.

    `columns` holds the document index followed by the fields of `_SPAN_SCHEMA`.
    """
    doc_idx, first, stop, start, end = np.stack(columns)[:, np.lexsort(columns[1::-1])]
    running_max_stop = np.maximum.accumulate(doc_idx << 32 | stop)
    group_starts = np.flatnonzero(
        doc_idx << 32 | first > np.append(-1, running_max_stop)[:-1]
    )
    merged = to_struct_array(
        first=first[group_starts],
        stop=np.maximum.reduceat(stop, group_starts),
        start=start[group_starts],
        end=np.maximum.reduceat(end, group_starts),
    )
    return to_list_array(doc_idx[group_starts], n_docs, merged)
