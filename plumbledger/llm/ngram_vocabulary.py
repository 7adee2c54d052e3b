"""Map corpus tokens to integer ids and assign trigrams to trie shards."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.llm.arrays import find_sorted, hash_rows
from plumbledger.llm.batches import rebatch_by_bytes
from plumbledger.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    pack_partitions,
    shuffle_and_apply,
)
from plumbledger.llm.words import split_words
from plumbledger.sources.workspace import materialize

# End-of-text token, also used as each text's initial context. This value is both its key and id.
END_TOKEN_ID = 0

_KEY_MARKER_BIT = 1 << 62
_MIN_PAIRS_IN_BATCH = 8
_MAX_HOT_PAIRS = 1 << 16


class Vocabulary(NamedTuple):
    """Training corpus statistics needed by every task. Their size does not grow with the corpus.

    A word's key is a 62-bit hash. Its id is its frequency rank if it is common, otherwise its key.
    `totals` holds the number of tokens, distinct tokens, shards and words split across shards,
    followed by an upper bound on the count of any rare word.
    """

    common_keys: np.ndarray
    common_ids: np.ndarray
    common_counts: np.ndarray
    hot_pairs: np.ndarray
    hot_pair_counts: np.ndarray
    totals: np.ndarray

    tokens = property(lambda self: int(self.totals[0]))
    distinct = property(lambda self: int(self.totals[1]))
    shards = property(lambda self: int(self.totals[2]))
    split_words = property(lambda self: int(self.totals[3]))
    rare_count = property(lambda self: int(self.totals[4]))

    def ids(self, keys: np.ndarray) -> np.ndarray:
        """Return the token id for each key."""
        order = np.argsort(keys)
        index = np.empty_like(keys)
        index[order] = find_sorted(self.common_keys, keys[order])
        return np.where(index < 0, keys, self.common_ids[index])

    def hot_pair(self, word: np.ndarray, prev_word: np.ndarray) -> np.ndarray:
        """Return the index of each id pair in `hot_pairs`, or -1 if not found."""
        is_common = np.maximum(word, prev_word) < len(self.common_counts)
        return find_sorted(
            self.hot_pairs, np.where(is_common, word << 32 | prev_word, -1)
        )

    def shard_of(
        self, word: np.ndarray, prev_word: np.ndarray, prev_prev_word: np.ndarray
    ) -> np.ndarray:
        """Return each trigram's shard.

        The shard key is the last word, the last two if that word is frequent, or all three if
        those two form a hot pair.
        """
        is_split = word < self.split_words
        is_hot = self.hot_pair(word, prev_word) >= 0
        return (
            hash_rows(word, prev_word * is_split, prev_prev_word * is_hot) % self.shards
        )


def token_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token keys, each token's index into them, and per-text token offsets."""
    words = split_words(texts)
    distinct, word_indices = words.distinct()
    hashes = map(xxhash.xxh3_64_intdigest, distinct.to_numpy(zero_copy_only=False))
    keys = (np.fromiter(hashes, np.uint64, len(distinct)) >> 2).view(
        np.int64
    ) | _KEY_MARKER_BIT
    tokens = np.insert(word_indices, words.bounds[1:], len(keys))
    return (
        np.append(keys, END_TOKEN_ID),
        tokens,
        words.bounds + np.arange(len(words.bounds)),
    )


def count_vocabulary(
    texts: DataFrame, max_common_words: int, tokens_per_shard: int
) -> Vocabulary:
    """Count the tokens in the `text` column and find the hot words and pairs to split across shards."""
    spark = texts.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts_df = texts.mapInArrow(
        partial(_partition_word_counts, tasks), PACKED_BLOCK_SCHEMA
    )
    counts_df = materialize(
        shuffle_and_apply(counts_df, tasks, _reduce_counts, "key long, count long"),
        "vocabulary",
    )
    words = counts_df.filter(F.col("key") >= 0)
    end_count = F.sum(F.when(F.col("key") == END_TOKEN_ID, F.col("count")))
    n_tokens, n_distinct, end_count = (
        n or 0 for n in words.agg(F.sum("count"), F.count("*"), end_count).first()
    )

    # At most `max_common_words` words can have a count above this threshold.
    rare_count = n_tokens // max_common_words
    common = words.filter(
        (F.col("count") > rare_count) & (F.col("key") != END_TOKEN_ID)
    ).toArrow()
    common = common.sort_by([("count", "descending"), ("key", "ascending")])
    keys = np.append(END_TOKEN_ID, common["key"].to_numpy())
    counts = np.append(end_count, common["count"].to_numpy())

    n_shards = max(
        math.ceil(n_tokens / tokens_per_shard), spark.sparkContext.defaultParallelism
    )
    n_split_words = 1 + np.count_nonzero(counts[1:] > n_tokens / n_shards / 32)
    totals = np.array([n_tokens, n_distinct, n_shards, n_split_words, rare_count])
    empty = np.zeros(0, np.int64)
    vocabulary = Vocabulary(
        np.sort(keys), np.argsort(keys), counts, empty, empty, totals
    )

    frequent_pairs = counts_df.filter(
        (F.col("key") < 0) & (F.col("count") > n_tokens / n_shards / 4)
    )
    candidates = [
        row.key
        for row in frequent_pairs.orderBy(F.desc("count"), "key").take(_MAX_HOT_PAIRS)
    ]
    return (
        _with_hot_pairs(texts, vocabulary, np.sort(candidates))
        if candidates
        else vocabulary
    )


def _pair_keys(keys: np.ndarray) -> np.ndarray:
    """Hash each token and its predecessor into a negative bigram key."""
    return ~hash_rows(keys, np.roll(keys, 1))


def _partition_word_counts(
    tasks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield exact word counts and counts of pairs frequent within a batch, partitioned by key."""
    for batch in rebatch_by_bytes(batches, 16 << 20):
        keys, tokens, _ = token_keys(batch["text"])
        pairs, pair_counts = np.unique(_pair_keys(keys[tokens]), return_counts=True)
        is_frequent = pair_counts >= _MIN_PAIRS_IN_BATCH
        counts = np.append(np.bincount(tokens), pair_counts[is_frequent])
        keys = np.append(keys, pairs[is_frequent])
        order = np.argsort(keys)
        yield pack_partitions(keys[order] % tasks, keys[order], counts[order])


def _reduce_counts(
    _: int, loads: Iterator[list[np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    total = pa.table({"key": np.zeros(0, np.int64), "count": np.zeros(0, np.int64)})
    for columns in loads:
        combined = pa.concat_tables([total, pa.table(columns, total.column_names)])
        summed = combined.group_by("key", use_threads=False).aggregate(
            [("count", "sum")]
        )
        total = summed.select(["key", "count_sum"]).rename_columns(total.column_names)
    yield from total.to_batches()


def _with_hot_pairs(
    texts: DataFrame, vocabulary: Vocabulary, candidates: np.ndarray
) -> Vocabulary:
    """Count candidate hot pairs exactly in a second pass, since no shard sees every occurrence."""

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches):
            keys, tokens, _ = token_keys(batch["text"])
            word = vocabulary.ids(keys)[tokens]
            prev_word = np.roll(word, 1)
            is_candidate = find_sorted(candidates, _pair_keys(keys[tokens])) >= 0
            is_candidate &= (word < vocabulary.split_words) & (
                prev_word < len(vocabulary.common_counts)
            )
            pairs, pair_counts = np.unique(
                (word << 32 | prev_word)[is_candidate], return_counts=True
            )
            yield pa.record_batch({"pair": pairs, "count": pair_counts})

    counts_df = (
        texts.mapInArrow(count_pairs, "pair long, count long")
        .groupBy("pair")
        .sum("count")
    )
    pairs, pair_counts = (
        column.to_numpy() for column in counts_df.toArrow().sort_by("pair").columns
    )
    return vocabulary._replace(hot_pairs=pairs, hot_pair_counts=pair_counts)
