"""Text similarity self-join that avoids comparing all pairs.

Candidate pairs of short texts, such as names, come from blocking (see `blocks`). Longer texts are
too expensive to replicate to every block, so their candidates come from an equi-join on signatures.
In both cases, length and character bitmap filters prune most false positives. Similarity bounds on
the full texts prune nearly all the rest, and only the remaining pairs are scored. Hot signatures
are detected from a sample, which affects how work is distributed but never the results.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbledger.functions.similarity import max_matching_blocks, similarity, stretches
from plumbledger.operators.blocks import SHORT_TEXT, find_short_text_candidates
from plumbledger.operators.components import connected_components, label_components
from plumbledger.operators.frames import (
    union_by_name,
    union_with_source,
    summary_table,
    with_column_no_inline,
)
from plumbledger.operators.sieve import prefilter_by_pairs
from plumbledger.operators.signatures import BITMAPS, MARGIN, SignatureScheme
from plumbledger.operators.skew import is_broadcastable, lookup
from plumbledger.session import run_concurrently
from plumbledger.sources.workspace import materialize

# Signatures shared by more texts than this are split into tiles of about TILE_SIDE**2 comparisons.
TILE_SIDE = 2_000

# Few texts in a block are compared, so it may hold this many times the tile side before splitting.
_TILE_SIDES_PER_BLOCK = 200

# Tasks are sized for texts that use their full signature budget; typical names use a tenth of it.
SIGNATURES_PER_TASK = 25_000_000
_FEWEST_TEXTS_PER_TASK = 500
_MOST_TEXTS_PER_TASK = 100_000

# Sampled texts per join side that correspond to a full tile and to a hot signature.
_SAMPLES_PER_TILE = 20
_SAMPLES_PER_HOT_SIGNATURE = 5

# For tables up to this many tiles wide, skew detection costs more than it can save.
_MIN_TILES_TO_SAMPLE = 4

# Limits what is collected and broadcast. Less frequent signatures are joined untiled, not dropped.
_MAX_HOT_SIGNATURES = 100_000


class _JoinSides(NamedTuple):
    """Signature rows for texts as the shorter and as the longer member of a pair."""

    shorter: DataFrame
    longer: DataFrame


class SimilarityJoin:
    """Finds pairs of texts whose `similarity`, with the smaller id first, is at least `threshold`.

    `texts` must have a unique `id` and a non-null `text`, and is read several times. `depth` and
    `tile_side` only affect performance.
    """

    def __init__(
        self,
        texts: DataFrame,
        threshold: float,
        *,
        depth: int | None = None,
        tile_side: int = TILE_SIDE,
    ) -> None:
        if not 0 < threshold <= 1:
            raise ValueError(
                f"threshold must be above 0 and at most 1, not {threshold}"
            )
        self._texts = texts
        self._threshold = threshold
        self._tile_side = tile_side
        self._pairs_with_long = F.length("text") >= SHORT_TEXT * threshold / (
            2 - threshold
        )
        self._block_scheme, self._scheme = run_concurrently(
            texts.sparkSession,
            lambda: SignatureScheme.fit(texts, threshold, depth),
            lambda: SignatureScheme.fit(
                texts.filter(self._pairs_with_long), threshold, depth
            ),
        )
        text_count = self._block_scheme.size
        signature_budget = self._scheme.size * self._scheme.budget
        cores = texts.sparkSession.sparkContext.defaultParallelism
        required_tasks = max(
            text_count / _MOST_TEXTS_PER_TASK, signature_budget / SIGNATURES_PER_TASK
        )
        self._tasks = max(
            1,
            min(
                cores * math.ceil(required_tasks / cores),
                text_count // _FEWEST_TEXTS_PER_TASK,
            ),
        )

    def pairs(self, text_filter: Column | None = None) -> DataFrame:
        """Return (`id_a`, `id_b`, `score`) for similar pairs; `score` is the `similarity` struct.

        If given, `text_filter` is a condition on `texts` that at least one text in a pair must meet.
        """
        return self._scored(self.candidates(text_filter))

    def candidates(self, text_filter: Column | None = None) -> DataFrame:
        """Return the ids and texts of the candidate pairs to score, a small superset of `pairs`."""
        is_large = self._scheme.size > _MIN_TILES_TO_SAMPLE * self._tile_side
        if text_filter is None:
            sides = self._sides(self._texts.select("id", "text"))
        else:
            flagged_texts = self._texts.select(
                "id", "text", text_filter.eqNullSafe(True).alias("is_open")
            )
            sides = self._sides(flagged_texts)
            sides = _exclude_closed_pairs(
                _prefilter_by_open_signatures(sides) if is_large else sides
            )
        long_text_pairs = self._meet(sides, self._crowded(sides) if is_large else None)
        return self._bounded(
            long_text_pairs.union(self._short(text_filter)), self._texts
        )

    def links(self) -> DataFrame:
        """Return id pairs with the same connected components as `pairs`, but often far fewer edges.

        Near-duplicate texts produce a quadratic number of pairs. Short texts are linked within their
        blocks, so those pairs are never shuffled. Longer texts that share a hot signature are first
        linked to its representative text. The full search then skips pairs within the components
        that are already connected.
        """
        short_text_edges = self._short(None, link=True).distinct()
        texts = self._texts.select("id", "text").filter(self._pairs_with_long)

        def verify_pairs(pairs: DataFrame) -> DataFrame:
            return self._scored(self._bounded(pairs, texts)).drop("score")

        sides = self._sides(texts)
        hot_signatures = self._crowded(sides)
        if hot_signatures is None:
            return verify_pairs(self._meet(sides, None)).union(short_text_edges)

        def find_candidates(
            sides: _JoinSides, hot_signatures: DataFrame, how: str, open_condition: str
        ) -> DataFrame:
            flag = F.expr(open_condition).alias("is_open")
            flagged_sides = (
                df.join(hot_signatures, "signature", how).select(*df.columns, flag)
                for df in sides
            )
            rekeyed_sides = _exclude_closed_pairs(_JoinSides(*flagged_sides))
            return self._meet(rekeyed_sides, self._crowded(rekeyed_sides))

        components = connected_components(
            verify_pairs(find_candidates(sides, hot_signatures, "inner", "id = leader"))
        )
        labelled_sides = self._sides(
            materialize(label_components(texts, "id", components, "group"), "texts")
        )
        cross_component_pairs = find_candidates(
            labelled_sides, self._crowded(labelled_sides), "left", "`group` != leader"
        )
        return (
            verify_pairs(cross_component_pairs)
            .union(components)
            .union(short_text_edges)
        )

    def _short(self, text_filter: Column | None, link: bool = False) -> DataFrame:
        is_open = F.lit(True) if text_filter is None else text_filter.eqNullSafe(True)
        texts = self._texts.select("id", "text", is_open.alias("is_open"))
        max_block_rows = self._tile_side * _TILE_SIDES_PER_BLOCK
        return find_short_text_candidates(
            texts, self._block_scheme, self._tasks, max_block_rows, link
        )

    def _sides(self, texts: DataFrame) -> _JoinSides:
        """Build the signature join sides for pairs whose longer text exceeds `SHORT_TEXT`."""
        repartitioned_texts = texts.filter(self._pairs_with_long).repartition(
            self._tasks, "id"
        )
        shorter, longer = self._scheme.signatures(repartitioned_texts)
        return _JoinSides(shorter, longer.filter(F.col("length") > SHORT_TEXT))

    def _crowded(self, sides: _JoinSides) -> DataFrame | None:
        """Return the hot signatures with a broadcast hint, or None if there are none.

        Each row has the number of salt buckets for the `shorter` and `longer` sides, and a `leader`:
        the most frequent group among its texts or, if there are no groups, a representative text id.
        """
        sample_modulus = max(1, self._tile_side // _SAMPLES_PER_TILE)
        if self._scheme.size <= sample_modulus * _SAMPLES_PER_HOT_SIGNATURE:
            return None
        sample = union_with_source("side", sides._asdict()).filter(
            F.xxhash64("id") % sample_modulus == 0
        )
        group = F.col("group" if "group" in sample.columns else "id").alias("group")
        pair_count = F.col("shorter") * F.col("longer")
        max_side_count = F.greatest("shorter", "longer")
        hot_signatures = (
            sample.groupBy("signature", group)
            .agg(
                *(
                    F.count_if(F.col("side") == side).alias(side)
                    for side in sides._fields
                )
            )
            .groupBy("signature")
            .agg(
                *(F.sum(side).alias(side) for side in sides._fields),
                F.max_by("group", F.struct(*sides._fields, "group")).alias("leader"),
            )
            .filter(
                (pair_count >= _SAMPLES_PER_HOT_SIGNATURE**2)
                | (max_side_count >= _SAMPLES_PER_TILE)
            )
            .orderBy(pair_count.desc(), max_side_count.desc(), "signature")
            .limit(_MAX_HOT_SIGNATURES)
            .withColumns(
                {s: F.floor(F.col(s) / _SAMPLES_PER_TILE) + 1 for s in sides._fields}
            )
        )
        rows = hot_signatures.collect()
        if not rows:
            return None
        return F.broadcast(
            summary_table(sample.sparkSession, rows, hot_signatures.schema.toDDL())
        )

    def _meet(self, sides: _JoinSides, hot_signatures: DataFrame | None) -> DataFrame:
        """Join on signature and filter by character overlap. A pair appears once per signature."""
        if hot_signatures is not None:
            sides = _tile_hot_signatures(sides, hot_signatures)
        # Each bit set in only one text's bitmap implies at least one unmatched character.
        overlap_bounds = ", ".join(
            f"{x}.length"
            + "".join(f" - bit_count({x}.{name} & ~{y}.{name})" for name in BITMAPS)
            for x, y in ("sl", "ls")
        )
        conditions = [
            "s.signature = l.signature",
            *(["s.group != l.group"] if "group" in sides.shorter.columns else []),
            "s.length < l.length OR (s.length = l.length AND s.id < l.id)",
            f"2 * least({overlap_bounds}) >= (s.length + l.length) * {self._threshold}D - {MARGIN}D",
        ]
        # Size estimates ignore signature fan-out, so force a sort-merge join to prevent a broadcast.
        shorter, longer = (df.repartition(self._tasks, "signature") for df in sides)
        joined_df = longer.alias("l").join(
            shorter.hint("merge").alias("s"), [*map(F.expr, conditions)]
        )
        return joined_df.selectExpr(
            "least(s.id, l.id) AS id_a", "greatest(s.id, l.id) AS id_b"
        )

    def _bounded(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        """Deduplicate `pairs`, join their `texts` and keep those that pass the similarity bounds."""
        text_pairs = self._with_texts(pairs.distinct(), texts)
        passes_bounds = _passes_similarity_bounds(self._threshold)
        return with_column_no_inline(text_pairs, "may_qualify", passes_bounds).filter(
            "may_qualify"
        )

    def _with_texts(self, pairs: DataFrame, texts: DataFrame) -> DataFrame:
        texts = texts.select("id", "text", max_matching_blocks("text").alias("matches"))
        text_pairs = pairs = (
            pairs if is_broadcastable(texts) else materialize(pairs, "candidates")
        )
        texts = prefilter_by_pairs(texts, pairs, "id")
        for suffix, other_suffix in ("ab", "ba"):
            suffixed_texts = texts.toDF(*(f"{name}_{suffix}" for name in texts.columns))
            text_pairs = lookup(
                text_pairs,
                suffixed_texts,
                f"id_{suffix}",
                row_id=f"id_{other_suffix}",
                keys_from=pairs,
            )
        # Candidates are small but expensive to score, so do not rely on size-based partitioning.
        return text_pairs.repartition(self._tasks, F.xxhash64("id_a", "id_b"))

    def _scored(self, candidates: DataFrame) -> DataFrame:
        score = similarity("text_a", "text_b", self._threshold).alias("score")
        return candidates.select("id_a", "id_b", score).filter(
            F.col("score.exact").isNotNull()
        )


def _passes_similarity_bounds(threshold: float) -> Column:
    """Check exact bounds that account for character order, which the bitmaps ignore.

    The edit distance is at most the number of unmatched characters. If the second text is long, a
    cheaper bound is used: M characters in B matching blocks contain at least M - 3B 4-grams.
    """
    total_length = F.length("text_a") + F.length("text_b")
    min_matched = F.ceil(total_length * threshold / 2 - MARGIN).cast("int")
    max_unmatched = F.greatest(total_length - 2 * min_matched, F.lit(0))
    within_edit_distance = (
        F.call_function("levenshtein", "text_a", "text_b", max_unmatched) >= 0
    )
    missing_ngram_count = F.size(
        F.array_except(stretches("text_a", 4), stretches("text_b", 4))
    )
    shares_enough_ngrams = F.length(
        "text_a"
    ) - 3 - missing_ngram_count >= min_matched - 3 * F.col("matches_b")
    return F.when(F.isnull("matches_b"), within_edit_distance).otherwise(
        shares_enough_ngrams
    )


def _tile_hot_signatures(sides: _JoinSides, hot_signatures: DataFrame) -> _JoinSides:
    """Salt hot signatures so each tile has its own join key; every pair still joins in one tile."""

    def salt_signatures(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            df.join(hot_signatures, "signature", "left")
            .fillna(1, [side, other_side])
            .withColumn(side, F.pmod(F.xxhash64("id", "signature"), side))
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), F.col(other_side) - 1))
            )
            .withColumn("signature", F.xxhash64("signature", "shorter", "longer"))
            .select(*df.columns)
        )

    return _JoinSides(
        salt_signatures(sides.shorter, "shorter", "longer"),
        salt_signatures(sides.longer, "longer", "shorter"),
    )


def _prefilter_by_open_signatures(sides: _JoinSides) -> _JoinSides:
    """Filter to the signatures of `is_open` texts before the shuffle, if they can be broadcast."""
    open_signatures = materialize(
        union_by_name(sides).filter("is_open").select("signature").distinct(), "wanted"
    )
    if not is_broadcastable(open_signatures):
        return sides
    return _JoinSides(
        *(df.join(open_signatures, "signature", "left_semi") for df in sides)
    )


def _exclude_closed_pairs(sides: _JoinSides) -> _JoinSides:
    """Re-key the signatures so that two texts do not join when `is_open` is false for both.

    `is_open` may be null for all rows of a signature, in which case they all join.
    """
    compatible_flags = (
        "CASE is_open WHEN true THEN array(true, false) ELSE array(NOT is_open) END"
    )
    longer = sides.longer.withColumn("is_open", F.explode(F.expr(compatible_flags)))
    join_key = F.xxhash64("signature", "is_open")
    rekeyed_sides = (
        df.withColumn("signature", join_key) for df in (sides.shorter, longer)
    )
    return _JoinSides(*(df.drop("is_open") for df in rekeyed_sides))
