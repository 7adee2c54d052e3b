"""Rank the review queue by the probability that each pair is the same company."""

from __future__ import annotations

import logging
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.functions.names import has_hangul
from plumbledger.functions.numbers import total
from plumbledger.operators.entities import (
    attach_pair_details,
    has_business_no,
    find_near_matches,
    resolve_entities,
)
from plumbledger.operators.frames import union_by_name, with_column_no_inline
from plumbledger.operators.skew import lookup
from plumbledger.operators.verdicts import get_latest_verdicts
from plumbledger.plans.vendors.scoring import entity_labels
from plumbledger.session import run_concurrently
from plumbledger.sources.tables import read_tables
from plumbledger.sources.workspace import materialize

log = logging.getLogger(__name__)

# Queued pairs whose first entity id is a multiple of this are held out of training.
HOLDOUT_MODULUS = 3

# Additive smoothing: each feature gets this many pseudo-observations at the base match rate.
SMOOTHING = 3

# Edits of this many characters or more fall into a single size bucket.
_LARGE_EDIT_THRESHOLD = 4

_PAIR_KEY = ["entity_a", "entity_b"]


def learned_review_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Return a `match_score` for each queued pair, learned from labels and past verdicts.

    Both the labels and the verdicts of held-out pairs are excluded from training. Logs the
    ROC AUC on the holdout set.
    """
    registry, labels, decisions = read_tables(
        spark, source, "vendor_registry", "vendor_labels", "review_decisions"
    )
    resolution = resolve_entities(registry)
    queue, ground_truth, verdicts = run_concurrently(
        spark,
        lambda: find_near_matches(resolution.entities),
        lambda: entity_labels(resolution.records, labels),
        lambda: get_latest_verdicts(decisions, resolution.records),
    )
    pairs = (
        union_by_name([queue, verdicts])
        .groupBy(
            F.least("entity_a", "entity_b").alias("entity_a"),
            F.greatest("entity_a", "entity_b").alias("entity_b"),
        )
        .agg(
            (F.count("score") > 0).alias("queued"),
            (F.avg(F.col("accepted").cast("int")) > 0.5).alias("accepted"),
        )
    )
    held_out = F.col("queued") & (F.col("entity_a") % HOLDOUT_MODULUS == 0)
    same_label = F.col("label_a") == F.col("label_b")
    examples = add_pair_features(
        attach_pair_details(pairs, ground_truth), resolution.entities
    ).withColumns(
        {
            "held_out": held_out,
            "same_label": same_label,
            "label": F.when(~held_out, F.coalesce(same_label, "accepted")).cast(
                "double"
            ),
        }
    )
    examples = materialize(examples, "pair_clues")
    ranked = examples.filter("queued").join(score_pairs(examples), _PAIR_KEY)
    ranked = materialize(
        ranked.select(*_PAIR_KEY, "held_out", "same_label", "match_score"), "ranked"
    )
    roc_auc = compute_roc_auc(ranked.filter("held_out"))
    log.info(
        "share of held-out comparisons in which the true pair ranks higher: %s", roc_auc
    )
    return ranked


def add_pair_features(pairs: DataFrame, entities: DataFrame) -> DataFrame:
    """Add `clues`, an array of categorical features derived from the registry for each pair.

    The features are the substring where the keys differ (a branch term suggests a match, 'holdings'
    a non-match), the edit pattern, registration number similarity, and bucketed record counts.
    """
    digits = F.when(has_business_no(), F.regexp_replace("cluster_key", "[^0-9]", ""))
    details = entities.select(
        "entity_id", "norm_key", "records", digits.alias("number")
    )
    a, b = F.col("norm_key_a"), F.col("norm_key_b")
    prefix_len = F.col("_head")
    suffix_len = F.col("_tail")
    df = with_column_no_inline(
        attach_pair_details(pairs, details), "_head", _common_prefix_length(a, b)
    )
    reversed_remainders = (F.reverse(F.substr(key, prefix_len + 1)) for key in (a, b))
    df = with_column_no_inline(df, "_tail", _common_prefix_length(*reversed_remainders))

    diffs = [
        F.substr(key, prefix_len + 1, F.length(key) - prefix_len - suffix_len)
        for key in (a, b)
    ]
    diffs_with_size = [
        F.struct(
            F.least(F.length(diff), F.lit(_LARGE_EDIT_THRESHOLD)).alias("size"),
            diff.alias("text"),
        )
        for diff in diffs
    ]
    shorter = F.least(*diffs_with_size)
    longer = F.greatest(*diffs_with_size)
    number_distance = F.levenshtein("number_a", "number_b")
    number_comparison = (
        F.when(number_distance <= 2, "alike")
        .when(number_distance > 2, "different")
        .when(F.coalesce("number_a", "number_b").isNotNull(), "one")
        .otherwise("none")
    )
    size_buckets = (
        F.floor(F.log2(fn("records_a", "records_b"))) for fn in (F.least, F.greatest)
    )
    features = {
        "difference": [longer["text"]],
        "edit": [
            shorter["size"],
            longer["size"],
            prefix_len == 0,
            suffix_len == 0,
            has_hangul(a),
        ],
        "numbers": [number_comparison],
        "sizes": size_buckets,
    }
    feature_strings = (
        F.concat_ws(" ", F.lit(name), *parts) for name, parts in features.items()
    )
    return df.select(*pairs.columns, F.array(*feature_strings).alias("clues"))


def score_pairs(examples: DataFrame) -> DataFrame:
    """Compute each pair's `match_score` from `clues`, training on pairs with a 0 or 1 `label`.

    A feature's weight is its shift in the log odds of a match, and weights are summed per pair
    (Fellegi and Sunter, 1969). Training is a single aggregation.
    """
    match_count, labelled_count = examples.agg(
        F.count_if(F.col("label") == 1), F.count("label")
    ).first()
    base_rate = (match_count + 1) / (labelled_count + 2)
    base_log_odds = math.log(base_rate / (1 - base_rate))

    features = examples.select(*_PAIR_KEY, "label", F.explode("clues").alias("clue"))
    match_rate = (F.sum("label") + SMOOTHING * base_rate) / (
        F.count("label") + SMOOTHING
    )
    weight = F.log(match_rate / (1 - match_rate)) - base_log_odds
    weights = features.dropna().groupBy("clue").agg(weight.alias("weight"))
    log_odds = base_log_odds + total("weight", "decimal(18,9)").cast("double")
    weighted_features = lookup(features, materialize(weights, "clue_weights"), "clue")
    return weighted_features.groupBy(*_PAIR_KEY).agg(
        (1 / (1 + F.exp(-log_odds))).alias("match_score")
    )


def compute_roc_auc(ranked: DataFrame) -> float | None:
    """Compute ROC AUC against `same_label`, rounding `match_score` into at most 10,001 bins."""
    is_match = F.col("same_label")
    score_bins = ranked.groupBy(F.round("match_score", 4)).agg(
        F.count_if(is_match), F.count_if(~is_match)
    )
    concordant = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(score_bins.collect()):
        concordant += positives * (total_negatives + negatives / 2)
        total_positives = total_positives + positives
        total_negatives = total_negatives + negatives
    return (
        concordant / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def _common_prefix_length(a: Column, b: Column) -> Column:
    char_matches = F.zip_with(
        F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y)
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )
