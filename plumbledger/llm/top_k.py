"""Exact top-k search by inner product, with the three-phase uniform threshold (Cao and Wang, 2004).

An inner product is the sum of partial scores over `m` slices of the dimensions, so a vector can
only reach a total score `t` if at least one of its partial scores reaches `t / m`.

1. Select the top-scoring vectors per slice in each partition. The k-th highest total among them
   is the cutoff, a lower bound on the true top-k scores.
2. Broadcast the cutoff and keep the entries that score at least `cutoff / m` in any slice.
3. Compute the missing partial scores for those entries and rank them by total score.

The candidates are never shuffled, and each task emits at most k rows per query, even with ties.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbledger.llm.arrays import run_start_mask, segment_ids, run_bounds
from plumbledger.operators.ordinals import with_row_number
from plumbledger.sources.workspace import materialize, new_scratch_path

SLICES = 2

# Maximum number of values (vector components plus results) per broadcast block of queries.
BLOCK_VALUES = 4_000_000

# Squared norms below this limit guarantee that inner products fit in a long.
MAX_SQUARED_NORM = 2.0**62

_TILE_QUERIES = 256
_TILE_VECTORS = 4096
_RESCORE_BATCH_VALUES = 1 << 20
_NO_CUTOFF = -np.iinfo(np.int64).max

# Array of shape (3, n) with rows for query, vector and score.
_Entries = np.ndarray


def quantize(vector: Column | str, scale: float) -> Column:
    """Quantize each component to `floor(scale * x)` as a long.

    Null, non-finite and out-of-range components become null.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < MAX_SQUARED_NORM, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to `k` top candidates per query as (`query_id`, `rank`, `vec_id`, `score`).

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties go to the
    smaller id, and shorter vectors are zero-padded. Rows are dropped if their id, vector or any
    component is null, or if their norm is large enough to overflow a score. Candidates are not
    deduplicated. Queries are deduplicated by id, keeping the smallest vector.
    """
    spark = queries.sparkSession
    candidates = materialize(_filter_valid_vectors(candidates), "vectors")
    deduped = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    n_queries, n_dims = deduped.agg(F.count("*"), F.max(F.size("vector"))).first()
    deduped = with_row_number(deduped, ["vec_id"], "place", 0)
    block_rows = max(1, block_values // ((n_dims or 0) + 3 * k))

    results_path = new_scratch_path(spark, "neighbours")
    for start in range(0, max(n_queries, 1), block_rows):
        block = deduped.filter(
            F.col("place").between(start, start + block_rows - 1)
        ).toArrow()
        block = block.sort_by("vec_id")
        ids = block["vec_id"].to_numpy()
        queries_bc = spark.sparkContext.broadcast(
            (ids, _to_matrix(block["vector"].combine_chunks()))
        )
        search = partial(_rank_candidates, candidates, queries_bc, k, exclude_own_id)

        kth = search(None).filter(F.col("rank") == k).toArrow()
        cutoffs = np.full(len(ids), _NO_CUTOFF)
        cutoffs[np.searchsorted(ids, kth["query_id"].to_numpy())] = kth[
            "score"
        ].to_numpy()
        cutoffs_bc = spark.sparkContext.broadcast(cutoffs)
        search(cutoffs_bc).write.mode("append").parquet(results_path)
        queries_bc.destroy()
        cutoffs_bc.destroy()
    return spark.read.parquet(results_path)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.filter(F.col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM))


def _rank_candidates(
    candidates: DataFrame,
    queries: Broadcast,
    k: int,
    exclude_own: bool,
    cutoffs: Broadcast | None,
) -> DataFrame:
    """Merge per-partition results into the top k for each query.

    Runs phase 1 if `cutoffs` is None, otherwise phases 2 and 3.
    """
    scan = partial(_scan, queries, cutoffs, k, exclude_own)
    entries = candidates.mapInArrow(scan, "query_id long, vec_id long, score long")
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return entries.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _scan(
    queries: Broadcast,
    cutoffs: Broadcast | None,
    k: int,
    exclude_own: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    query_ids, query_vectors = queries.value
    groups = np.array_split(
        np.arange(len(query_vectors)), len(query_vectors) // _TILE_QUERIES + 1
    )
    top_k = [np.zeros((3, 0), np.int64) for _ in groups]
    for ids, vectors in _iter_tiles(batches):
        for group_idx, group in enumerate(groups):
            allowed = query_ids[group, None] != ids if exclude_own else np.True_
            if cutoffs is None:
                cutoff = np.full(len(group), _NO_CUTOFF)
                mask_fn = partial(_top_score_mask, k + 1)
            else:
                cutoff = cutoffs.value[group]
                mask_fn = partial(_meets_slice_cutoff, cutoff)
            entries = _compute_full_scores(
                query_vectors[group], vectors, mask_fn, allowed
            )
            query_idx, vec_idx, score = entries[:, entries[2] >= cutoff[entries[0]]]
            matches = np.stack([group[query_idx], ids[vec_idx], score])
            top_k[group_idx] = _select_top_k(np.hstack([top_k[group_idx], matches]), k)
    for query_idx, vec_id, score in top_k:
        yield pa.record_batch(
            {"query_id": query_ids[query_idx], "vec_id": vec_id, "score": score}
        )


def _iter_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TILE_VECTORS):
            tile = batch.slice(start, _TILE_VECTORS)
            yield tile["vec_id"].to_numpy(), _to_matrix(tile["vector"])


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    has_value = np.arange(lengths.max(initial=0)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix


def _compute_slice_scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute each query's partial scores for one slice, using faster float64 only when exact."""
    max_product = int(np.abs(queries).max(initial=0)) * int(
        np.abs(vectors).max(initial=0)
    )
    dtype = np.float64 if max_product * queries.shape[1] < 2**53 else np.int64
    return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


def _top_score_mask(count: int, scores: np.ndarray) -> np.ndarray:
    mask = np.zeros(scores.shape, bool)
    pivot = max(scores.shape[1] - count, 0)
    np.put_along_axis(mask, np.argpartition(scores, pivot)[:, pivot:], True, axis=1)
    return mask


def _meets_slice_cutoff(cutoffs: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return (
        scores
        >= np.where(cutoffs == _NO_CUTOFF, _NO_CUTOFF, -(-cutoffs // SLICES))[:, None]
    )


def _compute_full_scores(
    queries: np.ndarray,
    vectors: np.ndarray,
    mask_fn: Callable[[np.ndarray], np.ndarray],
    allowed: np.ndarray,
) -> _Entries:
    """Compute full inner products for the allowed pairs that `mask_fn` selects in any slice."""
    n_dims = min(queries.shape[1], vectors.shape[1])
    slices = [
        (queries[:, d], vectors[:, d])
        for d in np.array_split(np.arange(n_dims), SLICES)
    ]
    selected = []
    for left, right in slices:
        scores = _compute_slice_scores(left, right)
        pairs = np.flatnonzero(mask_fn(scores) & allowed)
        selected.append((pairs, scores.take(pairs)))

    pairs = np.sort(np.concatenate([slice_pairs for slice_pairs, _ in selected]))
    pairs = pairs[run_start_mask(pairs)]
    (query_idx, vec_idx), total = np.divmod(pairs, len(vectors)), np.zeros_like(pairs)
    for (left, right), (slice_pairs, scores) in zip(slices, selected):
        scored = np.searchsorted(pairs, slice_pairs)
        total[scored] += scores
        missing = np.delete(np.arange(len(pairs)), scored)
        for batch in np.array_split(
            missing, len(missing) * n_dims // _RESCORE_BATCH_VALUES + 1
        ):
            total[batch] += np.einsum(
                "ij,ij->i", left[query_idx[batch]], right[vec_idx[batch]]
            )
    return np.stack([query_idx, vec_idx, total])


def _select_top_k(entries: _Entries, k: int) -> _Entries:
    query_idx, vec_id, score = entries
    entries = entries[:, np.lexsort([vec_id, -score, query_idx])]
    bounds = run_bounds(entries[0])
    return entries[:, np.arange(bounds[-1]) - bounds[segment_ids(bounds)] < k]
