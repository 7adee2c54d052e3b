"""Batched Viterbi decoding with a constant penalty for switching labels.

Long sequences are split into chunks that are processed in parallel. A chunk is recomputed whenever
its incoming scores change. This converges quickly because no label can trail the best one by more
than the switch penalty (Maleki, Musuvathi and Mytkowicz, 2014).
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from plumbledger.llm.arrays import lengths_to_bounds, segment_ids, concat_ranges

CHUNK_LENGTH = 1024


def viterbi(
    scores: np.ndarray,
    bounds: np.ndarray,
    switch_penalty: float,
    chunk_length: int = CHUNK_LENGTH,
) -> np.ndarray:
    """Return the label of each row of `scores` (items x labels) on its sequence's best path."""
    position = np.arange(len(scores)) - bounds[segment_ids(bounds)]
    starts = np.flatnonzero(position % chunk_length == 0)
    lengths = np.diff(starts, append=len(scores))
    is_continuation = position[starts] > 0
    path_scores = np.empty_like(scores)
    incoming = np.zeros_like(scores[starts])
    stale = np.arange(len(starts))
    while len(stale):
        rows = concat_ranges(starts[stale], lengths[stale])
        chunks = scores.take(rows, axis=0)
        chunk_bounds = lengths_to_bounds(lengths[stale])
        chunks[chunk_bounds[:-1]] += incoming[stale]
        path_scores[rows] = _forward_pass(chunks, chunk_bounds, switch_penalty)
        previous = incoming
        incoming = np.maximum(path_scores[starts - 1], -switch_penalty)
        incoming[~is_continuation] = 0
        stale = np.flatnonzero((incoming != previous).any(axis=1))
    return _trace_back(path_scores, bounds, switch_penalty)


def _forward_pass(
    scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Compute the best path score ending in each label, relative to the maximum at each item.

    Items are laid out in time-major order, longest sequence first, so each step is one slice.
    """
    seq_ids = segment_ids(bounds)
    position = np.arange(len(scores)) - bounds[seq_ids]
    step_bounds = lengths_to_bounds(np.bincount(position))
    packed_idx = (
        step_bounds[position] + np.argsort(np.argsort(-np.diff(bounds)))[seq_ids]
    )
    path_scores = np.empty(scores.shape[::-1], scores.dtype)
    path_scores[:, packed_idx] = scores.T
    incoming = np.zeros_like(path_scores[:, : len(bounds)])
    for start, stop in pairwise(step_bounds.tolist()):
        step_scores = path_scores[:, start:stop]
        step_scores += incoming[:, : stop - start]
        step_scores -= step_scores.max(axis=0)
        incoming = np.maximum(step_scores, -switch_penalty)
    return path_scores.take(packed_idx, axis=1).T


def _trace_back(
    path_scores: np.ndarray, bounds: np.ndarray, switch_penalty: float
) -> np.ndarray:
    """Backtrack span by span, keeping each label until its score drops below `-switch_penalty`."""
    n_items = len(path_scores)
    breaks = np.append(-1, np.flatnonzero(path_scores.T < -switch_penalty))
    span_labels = np.full(n_items, -1)
    first, last = bounds[:-1], bounds[1:] - 1
    while (is_active := last >= first).any():
        first, last = first[is_active], last[is_active]
        span_labels[last] = label = path_scores[last].argmax(axis=1)
        last = (
            breaks[np.searchsorted(breaks, label * n_items + last) - 1]
            - label * n_items
        )
    span_ends = np.flatnonzero(span_labels >= 0)
    return np.repeat(span_labels[span_ends], np.diff(span_ends, prepend=-1))
