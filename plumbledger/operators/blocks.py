"""Generate candidate pairs of short texts, with per-text shuffle size independent of table size.

The `n` rarest matched characters of two similar texts are among the `n + slack` rarest of either,
in the same order (see `signatures`). The first one or two form a blocking key, and Spark shuffles
each text to its blocks. Larger tables need longer signatures, which are extended within the task
and only while a text still has many candidates, so long signatures are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.similarity import ratio
from plumbledger.operators.components import local_connected_components
from plumbledger.operators.signatures import MARGIN, SignatureScheme, codes_to_ranks
from plumbledger.sources.workspace import materialize

# Maximum length of a short text, so that its character positions fit in a 64-bit mask.
SHORT_TEXT = 64

# Small blocks are searched together, in buckets of about this many rows.
_ROWS_PER_BUCKET = 50_000
_TYPICAL_BLOCKS_PER_TEXT = 16
_BUCKETS_PER_TASK = 16
_SAMPLES_PER_BLOCK = 100

# Extending a signature by one character costs about as much as this many comparisons.
_COMPARISONS_PER_PROBE = 12
_MAX_PROBES = 8

# Most signatures terminate early, so the depth limit uses this multiple of the per-text budget.
_BUDGETS_PER_TEXT = 4

# In link mode, a text with more candidates than this is first compared with just one of them.
_LARGE_GROUP_SIZE = 64

_CHUNK_SIZE = 1 << 16
_LETTERS, _PADDING = 192, 255

# A search key packs a signature into the high bits and a text index into the low 24 bits.
_TEXT_INDEX_MASK = (1 << 24) - 1
_HASH_MULTIPLIER = -0x61C8864680B583EB


def find_short_text_candidates(
    texts: DataFrame,
    scheme: SignatureScheme,
    n_tasks: int,
    max_block_rows: int,
    link: bool = False,
) -> DataFrame:
    """Return a superset of the similar short-text pairs (`id_a` < `id_b`), with possible duplicates.

    Pairs where `is_open` is false for both texts are excluded. With `link`, pairs are scored
    within each bucket, and only enough similar pairs to preserve the connected components are
    returned. The output then has fewer rows than were shuffled to the blocks, regardless of the
    number of similar pairs. Blocks larger than `max_block_rows` are split.
    """
    short_df = texts.withColumn("text", F.make_valid_utf8("text")).filter(
        F.length("text") <= SHORT_TEXT
    )
    # Adjacent sorted texts share prefixes and most of their blocks, so they compress well.
    sorted_df = short_df.repartitionByRange(n_tasks, "text", "id").sortWithinPartitions(
        "text"
    )
    blocked_df = scheme.blocks(sorted_df)
    if scheme.size > max_block_rows:
        stride = max(1, max_block_rows // _SAMPLES_PER_BLOCK)
        sample_df = scheme.blocks(short_df.filter(F.xxhash64("id") % stride == 0))
        blocked_df = _split_large_blocks(
            blocked_df, sample_df, max_block_rows // stride
        )
    target_buckets = scheme.size * _TYPICAL_BLOCKS_PER_TEXT / _ROWS_PER_BUCKET
    n_buckets = max(4 * n_tasks - 3, math.ceil(target_buckets))

    def search_bucket(bucket: pa.Table) -> pa.Table:
        return _BucketSearch(bucket, scheme, link).candidates()

    # Every column takes a full 8-byte word in the shuffle, so pack the three small ones together.
    role = F.expr(f"(int(is_open) * {SHORT_TEXT} + first) * {SHORT_TEXT} + last").alias(
        "role"
    )
    return (
        blocked_df.select(
            "id", role, F.pmod("block", F.lit(n_buckets)).alias("block"), "text"
        )
        .repartition(
            n_tasks * math.ceil(n_buckets / (n_tasks * _BUCKETS_PER_TASK)), "block"
        )
        .groupBy("block")
        .applyInArrow(search_bucket, "id_a long, id_b long")
    )


def _split_large_blocks(
    rows: DataFrame, sample_df: DataFrame, max_sample_rows: int
) -> DataFrame:
    """Salt skewed blocks that have more than `max_sample_rows` rows in `sample_df`.

    Rows are hashed into stripes, and each pair of stripes becomes a new block.
    """
    large_blocks_df = (
        sample_df.groupBy("block").count().filter(F.col("count") > max_sample_rows)
    )
    stripe_counts_df = large_blocks_df.select(
        "block", F.ceil(2 * F.col("count") / max_sample_rows).alias("stripes")
    )
    stripe = F.pmod(F.xxhash64("id", "block"), "stripes")
    paired_stripe = (stripe + F.col("step")) % F.col("stripes")
    return (
        rows.join(
            F.broadcast(materialize(stripe_counts_df, "large_blocks")), "block", "left"
        )
        .fillna(2, ["stripes"])
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.col("stripes") - 1)))
        .withColumn(
            "block",
            F.xxhash64(
                "block",
                F.least(stripe, paired_stripe),
                F.greatest(stripe, paired_stripe),
            ),
        )
        .select(*rows.columns)
    )


class _BucketSearch:
    """Candidate search within one bucket of blocks. Texts are indexed in (length, ID) order.

    Partial signatures are tracked in 3 x N *state* arrays. Each column holds a search key, the
    number of the text's rarest characters consumed (selected or skipped), and a bitmask of the
    selected positions.
    """

    def __init__(self, rows: pa.Table, scheme: SignatureScheme, link: bool) -> None:
        self._threshold = scheme.threshold
        self._link = link
        roles = rows["role"].to_numpy()
        self._first, self._last = np.divmod(roles % SHORT_TEXT**2, SHORT_TEXT)
        self._budget = _BUDGETS_PER_TEXT * scheme.budget
        ids, first_idx, inverse_idx = np.unique(
            rows["id"].to_numpy(), return_index=True, return_inverse=True
        )
        texts = rows["text"].take(first_idx).to_numpy()
        lengths = np.fromiter(map(len, texts), int).clip(1)
        order = np.argsort(lengths, kind="stable")
        self._ids = ids[order]
        self._texts = texts[order]
        self._lengths = lengths[order]
        self._text_of_row = np.argsort(order)[inverse_idx]
        self._shorter_than = np.searchsorted(self._lengths, np.arange(SHORT_TEXT + 2))
        min_match_ratio = self._threshold / (2 - self._threshold)
        self._least = (
            np.ceil(self._lengths * min_match_ratio - MARGIN).astype(int).clip(1)
        )
        self._least_as_shorter = np.ceil(
            self._lengths * self._threshold - MARGIN
        ).astype(int)

        is_open = roles[first_idx[order]] >= SHORT_TEXT**2
        self._regroup(np.where(is_open, np.arange(len(ids)), is_open.argmin()))
        self._links = [np.empty(0, int)]

        width = self._lengths[-1]
        codes = scheme.codes(
            self._texts.astype(f"U{width}").view(np.uint32).reshape(-1, width)
        )
        is_padding = np.arange(width) >= self._lengths[:, None]
        self._letters = np.where(
            is_padding, _PADDING, codes_to_ranks(codes) % _LETTERS
        ).astype(np.uint8)
        codes[is_padding] = 1 << 24
        packed = codes * SHORT_TEXT + np.arange(width, dtype=codes.dtype)
        self._by_rarity = (np.sort(packed) % SHORT_TEXT).astype(np.uint8)
        self._bitmaps = np.zeros((3, len(ids)), np.uint64)
        for chars in self._letters.T:
            bit = (chars != _PADDING).astype(np.uint64) << chars % 64
            self._bitmaps[1:] |= self._bitmaps[:-1] & bit
            self._bitmaps[0] |= bit

    def candidates(self) -> pa.Table:
        first, last = self._first, self._last
        text_idx = self._text_of_row
        pair_batches = [np.empty(0, int)]
        for depth, row_mask in ((1, first == last), (2, first < last)):
            states = np.zeros((3, row_mask.sum()), int)
            states[0] = text_idx[row_mask]
            for rarity_rank in (first, last)[:depth]:
                states[1] = rarity_rank[row_mask]
                self._pick(states)
            selected_idx = text_idx[row_mask]
            can_be_shorter = (
                self._lengths[selected_idx] - states[1] + depth
                >= self._least_as_shorter[selected_idx]
            )
            for pairs in _distinct_batches(
                self._search(states[:, can_be_shorter], states, depth)
            ):
                pair_batches.append(pairs[self._in_like_order(*_unpack_pairs(pairs))])
                if len(pair_batches) > 8:
                    pair_batches = [_sorted_unique(pair_batches)]
        a, b = _unpack_pairs(pairs := _sorted_unique(pair_batches))
        pairs = pairs[self._groups[a] != self._groups[b]]
        if self._link:
            pairs = np.concatenate([self._spanning(pairs), *self._links])
        a, b = self._ids[np.array(_unpack_pairs(pairs))].astype(int)
        return pa.table([np.minimum(a, b), np.maximum(a, b)], ["id_a", "id_b"])

    def _search(
        self, shorter: np.ndarray, longer: np.ndarray, depth: int
    ) -> Iterator[np.ndarray]:
        """Join `longer` to `shorter` on signature, or extend both and recurse if that is cheaper."""
        shorter, longer = (
            states.take(states[0].argsort(), axis=1) for states in (shorter, longer)
        )
        # Repeated characters produce duplicate signatures for a text; look up each only once.
        keys, key_starts, key_counts = np.unique(
            longer[0], return_index=True, return_counts=True
        )
        shorter_keys = _sorted_unique([shorter[0]])
        text_idx = keys & _TEXT_INDEX_MASK
        signatures = keys & ~_TEXT_INDEX_MASK
        lengths = self._lengths[text_idx]
        min_matches = self._least[text_idx]
        max_matches = lengths - np.minimum.reduceat(longer[1], key_starts) + depth
        max_length = ((2 * max_matches + 2 * MARGIN) / self._threshold - lengths).clip(
            0, SHORT_TEXT
        )
        stop_idx = np.minimum(self._shorter_than[max_length.astype(int) + 1], text_idx)
        starts = np.searchsorted(
            shorter_keys, signatures | self._shorter_than[min_matches]
        )
        counts = (np.searchsorted(shorter_keys, signatures | stop_idx) - starts).clip(0)
        candidate_idx = shorter_keys & _TEXT_INDEX_MASK
        if self._link:
            is_hot_key = np.isin(signatures, signatures[counts > _LARGE_GROUP_SIZE])
            hot_idx = np.flatnonzero(is_hot_key & (counts > 0))
            self._try_links(
                candidate_idx[starts[hot_idx] + counts[hot_idx] // 2], text_idx[hot_idx]
            )

        slack_limit = sum(
            math.comb(slack + depth + 1, slack) <= self._budget
            for slack in range(SHORT_TEXT)
        )
        at_max_depth = (
            (min_matches <= depth)
            | (lengths - min_matches >= slack_limit)
            | (depth >= _MAX_PROBES)
        )
        n_extensions = key_counts * (max_matches - min_matches + 1)
        max_comparisons = np.where(
            at_max_depth, counts, _COMPARISONS_PER_PROBE * n_extensions
        )
        large_group_idx = np.flatnonzero(
            (self._group_sizes[text_idx] > _LARGE_GROUP_SIZE)
            & (counts > _LARGE_GROUP_SIZE)
        )
        if len(large_group_idx):
            group_keys = shorter_keys & ~_TEXT_INDEX_MASK | self._groups[candidate_idx]
            order = group_keys.argsort()
            group_ids = self._groups[text_idx[large_group_idx]]
            bounds = [
                signatures[large_group_idx] | low
                for low in (0, group_ids, group_ids + 1, _TEXT_INDEX_MASK)
            ]
            start, group_start, group_end, end = np.searchsorted(
                group_keys[order], bounds
            )
            n_cross_group = end - group_end + group_start - start
            in_budget = (
                n_cross_group <= np.minimum(counts, max_comparisons)[large_group_idx]
            )
            for low, high in (
                (start[in_budget], group_start[in_budget]),
                (group_end[in_budget], end[in_budget]),
            ):
                yield from self._meet(
                    candidate_idx[order],
                    low,
                    high - low,
                    text_idx[large_group_idx[in_budget]],
                )
            counts[large_group_idx[in_budget]] = 0
        compare_idx = np.flatnonzero((counts > 0) & (counts <= max_comparisons))
        yield from self._meet(
            candidate_idx,
            starts[compare_idx],
            counts[compare_idx],
            text_idx[compare_idx],
        )

        extend_idx = np.flatnonzero((counts > max_comparisons).repeat(key_counts))
        prefixes = longer[0, extend_idx] & ~_TEXT_INDEX_MASK
        unique_prefixes, prefix_starts, prefix_counts = np.unique(
            prefixes, return_index=True, return_counts=True
        )
        for chunk in _chunk_slices(4 * prefix_counts):
            low, high = np.searchsorted(
                shorter[0],
                [unique_prefixes[chunk], unique_prefixes[chunk] | _TEXT_INDEX_MASK],
            )
            selected_idx = extend_idx[
                _concat_ranges(prefix_starts[chunk], prefix_counts[chunk])
            ]
            yield from self._search(
                self._extended(
                    shorter,
                    _concat_ranges(low, high - low),
                    self._least_as_shorter,
                    depth,
                ),
                self._extended(longer, selected_idx, self._least, depth),
                depth + 1,
            )

    def _extended(
        self,
        states: np.ndarray,
        selected_idx: np.ndarray,
        min_matches: np.ndarray,
        depth: int,
    ) -> np.ndarray:
        """Return all one-character extensions of the selected states that can reach `min_matches`."""
        text_idx = states[0, selected_idx] & _TEXT_INDEX_MASK
        n_consumed = states[1, selected_idx]
        n_extensions = (
            self._lengths[text_idx]
            - n_consumed
            - (min_matches[text_idx] - depth - 1).clip(0)
        )
        extended = states.take(selected_idx.repeat(n_extensions), axis=1)
        extended[1] = _concat_ranges(n_consumed, n_extensions)
        self._pick(extended)
        return extended

    def _pick(self, states: np.ndarray) -> None:
        """Hash the next rarest character and its relative position into each signature, in place."""
        keys, n_consumed, position_masks = states
        text_idx = keys & _TEXT_INDEX_MASK
        row_offset = text_idx * self._letters.shape[1]
        position = self._by_rarity.take(row_offset + n_consumed).astype(int)
        bit = 1 << position
        relative_position = np.bitwise_count(
            (position_masks & bit - 1).view(np.uint64)
        ).astype(int)
        token = relative_position << 8 | self._letters.take(row_offset + position)
        states[0] = (
            (keys >> 24 << 12) + token + 1
        ) * _HASH_MULTIPLIER & ~_TEXT_INDEX_MASK | text_idx
        n_consumed += 1
        position_masks |= bit

    def _meet(
        self,
        candidate_idx: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        text_idx: np.ndarray,
    ) -> Iterator[np.ndarray]:
        for chunk in _chunk_slices(counts):
            a = candidate_idx[_concat_ranges(starts[chunk], counts[chunk])]
            yield _pack_pairs(
                *self._of_like_letters(a, text_idx[chunk].repeat(counts[chunk]))
            )

    def _of_like_letters(
        self, a: np.ndarray, b: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cross-group pairs that have enough characters in common."""
        n_missing = sum(
            np.bitwise_count(bitmap[b] & ~bitmap[a]) for bitmap in self._bitmaps
        )
        valid_idx = np.flatnonzero(self._suffice(self._lengths[b] - n_missing, a, b))
        valid_idx = valid_idx[self._groups[a[valid_idx]] != self._groups[b[valid_idx]]]
        return a[valid_idx], b[valid_idx]

    def _in_like_order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Check each pair's longest common subsequence against the threshold; `b` must be sorted."""
        lcs_lengths = np.zeros(len(a), int)
        for start in range(0, len(a), _CHUNK_SIZE // 8):
            chunk = slice(start, start + _CHUNK_SIZE // 8)
            chars_a, chars_b = (
                self._letters[idx, : self._lengths[idx.max()]].T.copy()
                for idx in (a[chunk], b[chunk])
            )
            dp = np.zeros((len(chars_a) + 1, chars_a.shape[1]), np.uint8)
            adjacent_rows = list(pairwise(dp))
            for chars in np.minimum(chars_b, _PADDING - 1):
                np.maximum(
                    dp[1:], dp[:-1] + (chars_a == chars).view(np.uint8), out=dp[1:]
                )
                for prev_row, curr_row in adjacent_rows:
                    np.maximum(prev_row, curr_row, out=curr_row)
            lcs_lengths[chunk] = dp[-1]
        return self._suffice(lcs_lengths, a, b)

    def _suffice(
        self, n_matched: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> np.ndarray:
        return (
            2 * n_matched
            >= (self._lengths[a] + self._lengths[b]) * self._threshold - MARGIN
        )

    def _try_links(self, a: np.ndarray, b: np.ndarray) -> None:
        """Score at most one pair per `b`, and merge the groups of pairs that meet the threshold."""
        a, b = self._of_like_letters(a, b)
        b, first_idx = np.unique(b, return_index=True)
        if len(b) < _LARGE_GROUP_SIZE:
            return
        passes_lcs = self._in_like_order(a[first_idx], b)
        edges = np.array([a[first_idx], b])[:, passes_lcs]
        edges = np.take_along_axis(edges, self._ids[edges].argsort(axis=0), axis=0)
        scores = [
            ratio(text_a, text_b, self._threshold)
            for text_a, text_b in zip(*self._texts[edges])
        ]
        a, b = edges[:, np.array(scores, bool)]
        if len(a):
            self._links.append(_pack_pairs(a, b))
            groups = self._groups
            self._regroup(
                local_connected_components(groups[a], groups[b], len(groups))[groups]
            )

    def _spanning(self, pairs: np.ndarray) -> np.ndarray:
        """Return similar `pairs` that form a spanning forest over the groups, using union-find.

        Pairs that are already connected are not scored.
        """
        parent = self._groups.tolist()
        texts = self._texts.tolist()

        def find_root(node: int) -> int:
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        in_forest = np.zeros(len(pairs), bool)
        for start in range(0, len(pairs), _CHUNK_SIZE):
            edges = np.array(_unpack_pairs(pairs[start : start + _CHUNK_SIZE]))
            edges = np.take_along_axis(edges, self._ids[edges].argsort(axis=0), axis=0)
            for pair_idx, (a, b) in enumerate(zip(*edges.tolist()), start):
                if (
                    find_root(a) != find_root(b)
                    and ratio(texts[a], texts[b]) >= self._threshold
                ):
                    parent[find_root(b)], in_forest[pair_idx] = find_root(a), True
        return pairs[in_forest]

    def _regroup(self, groups: np.ndarray) -> None:
        self._groups, self._group_sizes = groups, np.bincount(groups)[groups]


def _pack_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return b << 24 | a


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return pairs & _TEXT_INDEX_MASK, pairs >> 24


def _sorted_unique(arrays: list[np.ndarray]) -> np.ndarray:
    values = np.sort(np.concatenate(arrays))
    return values[np.diff(values, prepend=~values[:1]) != 0]


def _distinct_batches(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Yield the values of `chunks` in size-bounded batches, each sorted and deduplicated."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk)
        if n_buffered > 32 * _CHUNK_SIZE:
            yield _sorted_unique(buffer)
            buffer, n_buffered = [], 0
    if n_buffered:
        yield _sorted_unique(buffer)


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + count)` for each start and count."""
    return np.arange(counts.sum()) + (starts - counts.cumsum() + counts).repeat(counts)


def _chunk_slices(sizes: np.ndarray) -> Iterator[slice]:
    """Return contiguous slices of `sizes` that each sum to about `_CHUNK_SIZE`."""
    starts = np.flatnonzero(
        np.diff((sizes.cumsum() - sizes) // _CHUNK_SIZE, prepend=-1)
    )
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))
