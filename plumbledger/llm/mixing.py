"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

A source upsampled to 1.4 times its size contributes one guaranteed copy of every document, plus an
extra copy of a sample. To hit the target word count, the sample is stratified by document size.
Each stratum has a fixed sample size and inclusion probabilities proportional to document size, and
selects the documents with the smallest ratio of random odds to inclusion odds.

A rank cutoff fully defines each stratum's sample, so texts are never sorted or grouped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbledger.llm.shared_ids import find_duplicate_ids, split_by_duplicate_ids
from plumbledger.operators.frames import union_by_name, with_column_no_inline
from plumbledger.operators.ordinals import with_row_number
from plumbledger.operators.skew import lookup
from plumbledger.sources.workspace import materialize

STRATA_PER_DOUBLING = 4

_STRATUM_KEY = ["source", "size_class"]
_ROUNDING_TOLERANCE = 1e-9


def word_count(text: Column | str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return (`source`, `weight`), repeating `cycle` over sources in code point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "n", 0
    )
    weight = F.get(F.array(*map(F.lit, cycle)), (F.col("n") % len(cycle)).cast("int"))
    return sources.select("source", weight.alias("weight"))


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    total_ratio: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Return each row's `doc_id`, `source`, `size`, `source_size`, `target` and `copies` in the mix.

    A budget of `total_ratio` times the total word count is split across sources by `weights`
    (`source`, `weight`). Each target is capped at `max_copies` times its source's size, and the
    excess is redistributed by weight. A source's sampled word count is within about half a
    document of its target.

    Null is treated as a regular source, and a source without a weight contributes nothing. A null
    or blank text has size 0 and no copies. The random draw is a hash of `doc_id`, size and `seed`,
    so results are deterministic. Rows with duplicate or null ids are sampled independently. Other
    columns are ignored.
    """
    doc_sizes = _compute_doc_sizes(docs)
    draws = _with_random_draw(doc_sizes, find_duplicate_ids(doc_sizes), seed)
    strata = _build_sampling_plan(draws, weights, total_ratio, max_copies)
    return _with_copies(draws, strata, doc_sizes).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_ratio: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Return each row, unchanged, repeated by its copy count from `allocate_copies`."""
    doc_sizes = _compute_doc_sizes(docs)
    duplicate_ids = find_duplicate_ids(doc_sizes)
    strata = _build_sampling_plan(
        _with_random_draw(doc_sizes, duplicate_ids, seed),
        weights,
        total_ratio,
        max_copies,
    )
    df = _with_size(
        docs.select("doc_id", "source", F.struct("*").alias("row")), "row.text"
    )
    df = _with_random_draw(df, duplicate_ids, seed, F.xxhash64("row.text"))
    repeated = F.explode(F.array_repeat(F.lit(0), "copies"))
    return _with_copies(df, strata, doc_sizes).select("row", repeated).select("row.*")


def _compute_doc_sizes(docs: DataFrame) -> DataFrame:
    return materialize(
        _with_size(docs.select("doc_id", "source", "text"), "text").drop("text")
    )


def _with_size(df: DataFrame, text_col: str) -> DataFrame:
    size_class = F.coalesce(F.floor(F.log2("size") * STRATA_PER_DOUBLING), F.lit(-1))
    return with_column_no_inline(df, "size", word_count(text_col)).withColumn(
        "size_class", size_class
    )


def _with_random_draw(
    df: DataFrame, duplicate_ids: DataFrame | None, seed: int, *tiebreakers: Column
) -> DataFrame:
    """Add a uniform `draw` column, using a row number to distinguish rows in `duplicate_ids`.

    Rows with the same id, source and size get the same set of draws regardless of `tiebreakers`.
    """
    hash_cols = [F.col("doc_id"), F.col("size"), F.lit(seed)]
    if duplicate_ids is None:
        return df.withColumn("draw", _hash_to_uniform(*hash_cols))
    unique_df, duplicate_df = split_by_duplicate_ids(df, duplicate_ids)
    # Including the input partition id spreads the numbering of identical rows across tasks.
    salted = duplicate_df.withColumn("origin", F.spark_partition_id())
    numbered = with_row_number(
        salted, ["doc_id", "source", "size", *tiebreakers, "origin"], "number"
    )
    draw = _hash_to_uniform(*hash_cols, F.col("number")).alias("draw")
    return union_by_name([unique_df, numbered]).select(*df.columns, draw)


def _build_sampling_plan(
    doc_sizes: DataFrame, weights: DataFrame, total_ratio: float, max_copies: int
) -> DataFrame:
    """Return one row per stratum with its guaranteed copies (`certain`) and sampling `cutoff`."""
    sum_of_squares = F.sum(F.pow("size", 2).cast("decimal(28)")).cast("double")
    strata = doc_sizes.groupBy(*_STRATUM_KEY).agg(
        F.count("*").alias("docs"),
        F.sum("size").alias("words"),
        F.try_divide(sum_of_squares, F.sum("size")).alias("pick_size"),
    )
    stratum = F.struct("size_class", "docs", "words", "pick_size")
    sources = strata.groupBy("source").agg(
        F.sum("words").alias("source_size"),
        F.sort_array(F.collect_list(stratum), asc=False).alias("strata"),
    )
    weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted = sources.join(
        weights.toDF("named", "weight"), F.expr("source <=> named"), "left"
    )
    sources = materialize(
        weighted.withColumn("weight", F.greatest("weight", F.lit(0.0))), "sources"
    )
    targets = sources.withColumn(
        "target", _target_size(sources, total_ratio, max_copies)
    )
    strata = materialize(_allocate_stratum_samples(targets), "strata")
    cutoffs = _compute_cutoffs(doc_sizes, strata.filter("picks > 0")).toDF(
        "named", "class", "cutoff"
    )
    plan = strata.join(
        cutoffs, F.expr("source <=> named AND size_class = class"), "left"
    )
    return materialize(plan.drop("named", "class"), "mix")


def _target_size(sources: DataFrame, total_ratio: float, max_copies: int) -> Column:
    """Compute targets by water-filling: raise words per unit weight until no more sources are capped."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    level = 0.0
    while True:
        is_uncapped = weight * level < cap
        unallocated = total_ratio * F.sum("source_size") - F.sum(
            F.when(is_uncapped, 0).otherwise(cap)
        )
        next_level = sources.agg(
            F.try_divide(unallocated, F.sum(F.when(is_uncapped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return F.least(cap, weight * level)
        level = next_level


def _allocate_stratum_samples(sources: DataFrame) -> DataFrame:
    """Compute each stratum's sample size (`picks`).

    The largest size classes are allocated first so that smaller ones absorb the rounding error.
    """
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    sources = sources.withColumn(
        "certain", F.floor(rate + _ROUNDING_TOLERANCE).cast("int")
    )

    def make_state(budget: Column, remaining_words: Column, picks: Column) -> Column:
        return F.struct(
            budget.alias("owed"),
            remaining_words.alias("unvisited"),
            picks.alias("picks"),
        )

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        pick_size = F.coalesce(stratum.pick_size, F.lit(1.0))
        remaining_words = acc.unvisited - stratum.words
        expected_picks = (
            acc.owed * stratum.words / F.greatest(acc.unvisited, F.lit(1)) / pick_size
        )
        rounded = F.floor(
            expected_picks + _hash_to_uniform(F.col("source"), stratum.size_class)
        )
        min_picks = F.ceil((acc.owed - remaining_words) / pick_size)
        max_picks = F.floor(acc.owed / pick_size)
        picks = F.when(
            min_picks <= max_picks, _clip(rounded, min_picks, max_picks)
        ).otherwise(F.floor((acc.owed - remaining_words / 2) / pick_size + 0.5))
        picks = _clip(picks, F.lit(0), F.least(stratum.docs, stratum.words))
        return make_state(
            acc.owed - picks * pick_size,
            remaining_words,
            F.array_append(acc.picks, picks),
        )

    budget = F.col("target") - F.col("certain") * F.col("source_size")
    initial_state = make_state(
        budget, F.col("source_size"), F.array().cast("array<long>")
    )
    picks = F.aggregate("strata", initial_state, allocate_stratum).picks
    strata = F.zip_with(
        "strata", picks, lambda stratum, n: stratum.withField("picks", n)
    )
    return sources.select(
        "source", "source_size", "target", "certain", F.inline(strata)
    )


def _pareto_rank() -> Column:
    """Return random odds over inclusion odds, monotonically rescaled to spread evenly over (0, 1)."""

    def odds(probability: Column) -> Column:
        probability = _clip(
            probability, F.lit(_ROUNDING_TOLERANCE**2), F.lit(1 - _ROUNDING_TOLERANCE)
        )
        return probability / (1 - probability)

    inclusion_prob = F.col("picks") * F.try_divide("size", "words")
    rank = odds(F.col("draw")) / odds(inclusion_prob)
    scaled = rank * odds(F.col("picks") / F.col("docs"))
    return scaled / (1 + scaled)


def _compute_cutoffs(doc_sizes: DataFrame, strata: DataFrame) -> DataFrame:
    """Find each stratum's `picks`-th smallest rank. No task sorts more than about √n of n ranks."""
    ranked = lookup(
        doc_sizes, strata, _STRATUM_KEY, "inner", row_id="draw", match_nulls=True
    )
    ranked = ranked.withColumn("rank", _pareto_rank()).select(
        *_STRATUM_KEY,
        "draw",
        "picks",
        "rank",
        F.floor(F.col("rank") * F.sqrt("docs")).alias("band"),
    )
    bands = ranked.groupBy(*_STRATUM_KEY, "picks", "band").count()
    preceding_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEY).orderBy("band")
    ) - F.col("count")
    bands = bands.withColumn("wanted", F.col("picks") - preceding_count)
    cutoff_bands = materialize(
        bands.filter("wanted BETWEEN 1 AND count").drop("picks", "count"), "bands"
    )
    candidates = lookup(
        ranked,
        cutoff_bands,
        [*_STRATUM_KEY, "band"],
        "inner",
        row_id="draw",
        match_nulls=True,
    )
    rank_counts = candidates.groupBy(*_STRATUM_KEY, "wanted", "rank").count()
    running_count = F.sum("count").over(
        Window.partitionBy(*_STRATUM_KEY).orderBy("rank")
    )
    at_or_above_cutoff = rank_counts.withColumn("reached", running_count).filter(
        "reached >= wanted"
    )
    return at_or_above_cutoff.groupBy(*_STRATUM_KEY).agg(F.min("rank"))


def _with_copies(df: DataFrame, strata: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    joined = lookup(
        df, strata, _STRATUM_KEY, row_id="draw", match_nulls=True, keys_from=doc_sizes
    )
    sampled = F.coalesce(_pareto_rank() <= F.col("cutoff"), F.lit(False)).cast("int")
    copies = F.when(F.col("size") > 0, F.col("certain") + sampled).otherwise(0)
    return joined.withColumn("copies", copies)


def _hash_to_uniform(*columns: Column) -> Column:
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def _clip(value: Column, low: Column, high: Column) -> Column:
    return F.least(F.greatest(value, low), high)
