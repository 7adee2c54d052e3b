"""Score documents with a word trigram model stored in sharded Elias-Fano tries.

No n-grams are pruned. Each trie stores them in reverse order (the word, then its context), and the
tries are sharded so that scoring a token takes one traversal of one shard. Tokens are shuffled to
their shards, and no task memory-maps more than one shard.

Smoothing uses Dirichlet priors (MacKay and Peto, 1995). For a word `w` after `u v`,

    P(w | u v) = (P(w) + (c(v w) + g(v) c(u v w)) / m) / (1 + (c(v) + g(v) c(u v)) / m)

where `P(w)` is the add-0.1 unigram probability, `m` is `BIGRAM_PRIOR`, and `g(v)` is
`(c(v) + m) / TRIGRAM_PRIOR`, with all rare words given the same `c(v)`. The numerator is the
`probability` of the longest n-gram ending in `w`. The reciprocal of the denominator is the
`backoff` of the longest n-gram ending in `v`, so it is applied one token earlier.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.llm import shared_files
from plumbledger.llm.arrays import (
    lengths_to_bounds,
    find_sorted,
    segment_ids,
    run_bounds,
    hash_rows,
    segment_sums,
)
from plumbledger.llm.batches import rebatch_by_bytes, sanitize_text
from plumbledger.llm.ngram_trie import STEPS_PER_DECADE, TrieLevel, build_level
from plumbledger.llm.ngram_vocabulary import (
    END_TOKEN_ID,
    Vocabulary,
    count_vocabulary,
    token_keys,
)
from plumbledger.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    pack_partitions,
    shuffle_and_apply,
    cleanup_shuffle,
)
from plumbledger.llm.shared_ids import find_duplicate_ids, split_by_duplicate_ids
from plumbledger.operators.skew import lookup
from plumbledger.sources import filesystem
from plumbledger.sources.workspace import materialize, scratch_block

UNIGRAM_PRIOR = 0.1
BIGRAM_PRIOR = 2000.0
TRIGRAM_PRIOR = 200.0

# A word is common if its relative frequency exceeds 1 / COMMON_WORDS. Every task memory-maps the
# list of common words.
COMMON_WORDS = 1 << 23
SHARD_TOKENS = 2_000_000

_HEADER_FILE = "model.arrow"
_ORDERS = (1, 2, 3)

# Unigram scores are summed in fixed point (units of 2 ** -32) so the total is order-independent.
_BASE_SCORE_SCALE = 1 << 32
_METRIC_COLUMNS = ("n_tokens", "n_known", "base_units", "steps")


def train_language_model(
    docs: DataFrame,
    location: str,
    common_words: int = COMMON_WORDS,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Count the n-grams in every `text` and write the model to `location` on shared storage.

    Text is tokenized on ASCII whitespace, with A-Z lowercased and an end token appended; null or
    blank text yields only the end token. Rows are not deduplicated, and empty input produces a
    model with no known tokens. `shard_tokens` affects performance only. Raises `FileExistsError`
    if `location` already contains a model.
    """
    spark = docs.sparkSession
    location = filesystem.qualify_path(spark, location)
    if filesystem.exists(spark, f"{location}/{_HEADER_FILE}"):
        raise FileExistsError(f"{location} already holds a language model")
    texts = docs.select(sanitize_text().alias("text"))
    with scratch_block(spark):
        vocabulary = count_vocabulary(texts, common_words, shard_tokens)
    vocab_file = shared_files.unique_name("vocabulary", "arrow")
    shared_files.write_arrays(f"{location}/{vocab_file}", vocabulary._asdict())

    trigrams = texts.mapInArrow(
        partial(_partition_ngram_counts, f"{location}/{vocab_file}"),
        PACKED_BLOCK_SCHEMA,
    )
    build_shard = partial(_build_shard, location, vocab_file)
    shards_df = shuffle_and_apply(
        trigrams, vocabulary.shards, build_shard, "shard long, file string, tokens long"
    )
    _, files, token_counts = zip(*sorted(shards_df.collect()))
    header = {"file": files, "tokens": token_counts, "vocabulary": [vocab_file]}
    shared_files.write_arrays(f"{location}/{_HEADER_FILE}", header)
    cleanup_shuffle(shards_df)


def score_documents(docs: DataFrame, location: str) -> DataFrame:
    """Score each row with the model at `location`, returning its `doc_id` and metrics.

    `score` is the log10 probability of the whole text, and `base_score` is the unigram-only
    equivalent. `n_known` is how many of its `n_tokens` were seen in training, and `train_tokens`
    is the training corpus size. Rows with a duplicate or null id are each scored on their own
    text. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    duplicate_ids = find_duplicate_ids(texts)
    if duplicate_ids is None:
        return _score_texts(texts, location)
    unique_df, duplicate_df = split_by_duplicate_ids(texts, duplicate_ids)
    # Re-key rows with duplicate ids by text hash, score each distinct text once, then join back.
    rekeyed_df = duplicate_df.select("doc_id", F.xxhash64("text"), "text").toDF(
        "shared", "doc_id", "text"
    )
    scores_df = materialize(
        _score_texts(rekeyed_df.select("doc_id", "text").distinct(), location), "scores"
    )
    joined_df = lookup(rekeyed_df.drop("text"), scores_df, "doc_id").withColumn(
        "doc_id", F.col("shared")
    )
    return _score_texts(unique_df, location).unionByName(joined_df.drop("shared"))


def _score_texts(texts: DataFrame, location: str) -> DataFrame:
    """Compute the metrics for each text. `doc_id` must be unique."""
    spark = texts.sparkSession
    location = filesystem.qualify_path(spark, location)
    header = shared_files.map_arrays(f"{location}/{_HEADER_FILE}")
    vocab_path = f"{location}/{header['vocabulary'][0]}"
    # Mitigate skew by giving more tasks to hot shards, e.g. one with a very frequent trigram.
    parallelism = max(len(header["tokens"]), spark.sparkContext.defaultParallelism)
    tasks_per_shard = np.rint(
        parallelism * (header["tokens"] / max(header["tokens"].sum(), 1))
    )
    first_task = lengths_to_bounds(np.maximum(tasks_per_shard, 1).astype(np.int64))
    n_tasks = int(first_task[-1])
    n_reducers = max(n_tasks // 4, 1)

    tokens_df = texts.mapInArrow(
        partial(_partition_tokens, vocab_path, first_task), PACKED_BLOCK_SCHEMA
    )
    partial_scores = shuffle_and_apply(
        tokens_df,
        n_tasks,
        partial(_score_shard, location, first_task, n_reducers),
        PACKED_BLOCK_SCHEMA,
    )
    schema = ", ".join(f"{name} long" for name in ("doc_id", *_METRIC_COLUMNS))
    metrics_df = shuffle_and_apply(partial_scores, n_reducers, _reduce_scores, schema)
    return metrics_df.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"),
        F.lit(_load_vocabulary(vocab_path).tokens).cast("long").alias("train_tokens"),
        (
            F.sum(F.col("base_units").cast("decimal(28)")).cast("double")
            / _BASE_SCORE_SCALE
        ).alias("base_score"),
        F.least(F.sum("steps") / STEPS_PER_DECADE, F.lit(0.0)).alias("score"),
    )


def _load_vocabulary(path: str) -> Vocabulary:
    return Vocabulary(**shared_files.map_arrays(path))


def _unigram_probability(vocabulary: Vocabulary, counts: np.ndarray) -> np.ndarray:
    total = vocabulary.tokens + UNIGRAM_PRIOR * (vocabulary.distinct + 1)
    return (counts + UNIGRAM_PRIOR) / total


def _build_trigrams(
    tokens: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token and its two predecessors. Context never extends past an end token."""
    prev_1 = np.roll(tokens, 1)
    return tokens, prev_1, np.where(prev_1 == end_id, end_id, np.roll(tokens, 2))


def _partition_ngram_counts(
    words: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = _load_vocabulary(words)
    for batch in rebatch_by_bytes(batches, 8 << 20):
        keys, tokens, _ = token_keys(batch["text"])
        ids, ranks = np.unique(vocabulary.ids(keys), return_inverse=True)
        word, prev_1, prev_2 = _build_trigrams(ranks[tokens], ranks[-1])
        bigram_keys, bigram_idx = np.unique(word << 32 | prev_1, return_inverse=True)
        trigram_keys, counts = np.unique(bigram_idx << 32 | prev_2, return_counts=True)
        bigram_keys = bigram_keys[trigram_keys >> 32]
        trigrams = (
            ids[bigram_keys >> 32],
            ids[bigram_keys & 0xFFFFFFFF],
            ids[trigram_keys & 0xFFFFFFFF],
        )
        yield pack_partitions(vocabulary.shard_of(*trigrams), *trigrams, counts)


def _build_shard(
    location: str, words: str, shard: int, loads: Iterator[list[np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    vocabulary = _load_vocabulary(f"{location}/{words}")
    *trigrams, counts = np.hstack([np.zeros((4, 0), np.int64), *map(np.stack, loads)])
    trie_file = shared_files.unique_name(f"trie-{shard:07d}", "arrow")
    shared_files.write_arrays(
        f"{location}/{trie_file}", _build_trie(vocabulary, trigrams, counts)
    )
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "file": trie_file, "tokens": counts.sum()}]
    )


def _build_trie(
    vocabulary: Vocabulary, trigrams: list[np.ndarray], counts: np.ndarray
) -> dict[str, np.ndarray]:
    n_common = len(vocabulary.common_counts)
    rare_ids = np.sort(np.concatenate([ids[ids >= n_common] for ids in trigrams]))
    rare_ids = rare_ids[run_bounds(rare_ids)[:-1]]

    def build_nodes(
        parents: np.ndarray | int, ids: np.ndarray, replicated: np.ndarray
    ) -> tuple:
        """Return a level's parents, word ids and counts, plus the node index of each trigram."""
        keys = parents << 32 | _to_shard_local_ids(ids, n_common, rare_ids)
        keys, node = np.unique(np.append(keys, replicated), return_inverse=True)
        node = node[: len(ids)]
        return keys >> 32, keys & 0xFFFFFFFF, np.bincount(node, counts, len(keys)), node

    # Words split across shards and hot bigrams are replicated to every shard with global counts.
    root, word, count_1, node = build_nodes(
        0, trigrams[0], np.arange(vocabulary.split_words)
    )
    count_1[: vocabulary.split_words] = vocabulary.common_counts[
        : vocabulary.split_words
    ]
    unigram, prev_1, count_2, node = build_nodes(
        node, trigrams[1], vocabulary.hot_pairs
    )
    hot_idx = vocabulary.hot_pair(word[unigram], prev_1)
    count_2[hot_idx >= 0] = vocabulary.hot_pair_counts[hot_idx[hot_idx >= 0]]
    bigram, prev_2, count_3, _ = build_nodes(node, trigrams[2], root[:0])

    def trigram_weight(ids: np.ndarray) -> np.ndarray:
        common_counts = vocabulary.common_counts.take(ids, mode="clip")
        count = np.where(ids < n_common, common_counts, vocabulary.rare_count)
        return (ids != END_TOKEN_ID) * (count + BIGRAM_PRIOR) / TRIGRAM_PRIOR

    mass_1 = _unigram_probability(vocabulary, count_1)
    mass_2 = mass_1[unigram] + count_2 / BIGRAM_PRIOR
    mass_3 = mass_2[bigram] + count_3 * trigram_weight(prev_1)[bigram] / BIGRAM_PRIOR
    denom_1 = 1 + count_1 / BIGRAM_PRIOR
    denom_2 = denom_1[unigram] + count_2 * trigram_weight(word)[unigram] / BIGRAM_PRIOR
    log = np.log10
    levels = [
        build_level(root, 1, word, probability=log(mass_1), backoff=-log(denom_1)),
        build_level(
            unigram, len(word), prev_1, probability=log(mass_2), backoff=-log(denom_2)
        ),
        build_level(bigram, len(prev_1), prev_2, probability=log(mass_3)),
    ]
    arrays = {
        f"{n}.{name}": level[name]
        for n, level in zip(_ORDERS, levels)
        for name in level
    }
    return {**arrays, "rare": rare_ids, "counts": count_1.astype(np.int64)}


def _to_shard_local_ids(
    ids: np.ndarray, n_common: int, rare_ids: np.ndarray
) -> np.ndarray:
    """Remap ids to a compact range: common words, one unknown-word id, the shard's rare words."""
    local_ids = ids.copy()
    rare_idx = np.flatnonzero(ids >= n_common)
    local_ids[rare_idx] = n_common + 1 + find_sorted(rare_ids, ids[rare_idx])
    return local_ids


def _partition_tokens(
    words: str, first_task: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = _load_vocabulary(words)
    tasks_per_shard = np.diff(first_task)
    for batch in rebatch_by_bytes(batches, 8 << 20):
        keys, tokens, bounds = token_keys(batch["text"])
        trigrams = _build_trigrams(vocabulary.ids(keys)[tokens], END_TOKEN_ID)
        row = segment_ids(bounds)
        shard = vocabulary.shard_of(*trigrams)
        doc_ids = batch["doc_id"].fill_null(0).to_numpy()
        null_mask = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
        task = first_task[shard] + hash_rows(doc_ids)[row] % tasks_per_shard[shard]
        yield pack_partitions(task, doc_ids[row], null_mask[row], *trigrams)


def _score_shard(
    location: str,
    first_task: np.ndarray,
    collectors: int,
    task: int,
    loads: Iterator[list[np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    header = shared_files.map_arrays(f"{location}/{_HEADER_FILE}")
    vocabulary = _load_vocabulary(f"{location}/{header['vocabulary'][0]}")
    shard = np.searchsorted(first_task, task, side="right") - 1
    trie = shared_files.map_arrays(f"{location}/{header['file'][shard]}")
    for doc_ids, null_mask, *trigrams in loads:
        counts, steps = _lookup_ngrams(vocabulary, trie, trigrams)
        base_units = np.rint(
            np.log10(_unigram_probability(vocabulary, counts)) * _BASE_SCORE_SCALE
        )
        metrics = np.ones_like(counts), counts > 0, base_units.astype(np.int64), steps
        totals = _sum_by_document(doc_ids, null_mask, *metrics)
        yield pack_partitions(hash_rows(totals[0]) % collectors, *totals)


def _lookup_ngrams(
    vocabulary: Vocabulary, trie: dict[str, np.ndarray], trigrams: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's training count and its longest n-gram's log probability plus backoff."""
    oov_score = round(np.log10(_unigram_probability(vocabulary, 0)) * STEPS_PER_DECADE)
    log_prob = np.full(len(trigrams[0]), oov_score)
    counts, backoff, nodes = np.zeros((3, len(log_prob)), np.int64)
    rows = np.arange(len(log_prob))
    n_common = len(vocabulary.common_counts)
    for order, ids in zip(_ORDERS, trigrams):
        level = TrieLevel(
            {name.removeprefix(f"{order}."): array for name, array in trie.items()}
        )
        nodes = level.find(
            nodes, _to_shard_local_ids(ids[rows], n_common, trie["rare"])
        )
        rows = rows.compress(nodes >= 0)
        nodes = nodes.compress(nodes >= 0)
        log_prob[rows] = level.steps("probability", nodes)
        if order < _ORDERS[-1]:
            backoff[rows] = level.steps("backoff", nodes)
        if order == 1:
            counts[rows] = trie["counts"][nodes]
    return counts, log_prob + backoff


def _sum_by_document(
    doc_ids: np.ndarray, null_mask: np.ndarray, *metrics: np.ndarray
) -> list:
    """Sum the metrics over each run of consecutive rows from the same document."""
    runs = run_bounds(doc_ids, null_mask)
    return [
        doc_ids[runs[:-1]],
        null_mask[runs[:-1]],
        *(segment_sums(column, runs) for column in metrics),
    ]


def _reduce_scores(
    _: int, loads: Iterator[list[np.ndarray]]
) -> Iterator[pa.RecordBatch]:
    for columns in loads:
        order = np.argsort(columns[0])
        doc_ids, null_mask, *metrics = _sum_by_document(
            *(column[order] for column in columns)
        )
        nullable_ids = pa.array(doc_ids, mask=null_mask.astype(bool))
        yield pa.record_batch([nullable_ids, *metrics], ["doc_id", *_METRIC_COLUMNS])
