"""Suggest Hangul aliases for Latin-script names, using known aliases as training data.

Two mappings are learned from names alone: the romanization of each jamo (Hangul letter), and the
Latin suffix associated with each Hangul industry term. Hangul keys are romanized with the first,
then matched to Latin keys on shared character n-grams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbledger.functions.names import has_hangul
from plumbledger.operators.entities import alias_keys, normalize_records
from plumbledger.operators.frames import with_column_no_inline
from plumbledger.operators.skew import lookup
from plumbledger.plans.vendors.scoring import LABEL_COLUMN
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import publish_table
from plumbledger.sources.tables import read_tables
from plumbledger.sources.workspace import materialize

ALIAS_SUGGESTIONS = "alias_suggestions"

# Unicode orders syllables from U+AC00 by initial, vowel and final: (stride, jamo count).
_FIRST_SYLLABLE = 0xAC00
_SYLLABLE_PARTS = ((21 * 28, 19), (28, 21), (1, 28))

_MAX_ROMANIZATION_LENGTH = 3
_SUFFIX_LENGTH = 3
_NGRAM_LENGTHS = (5, 9)

# Minimum number of aliases required to associate a suffix with a cue.
_MIN_SUPPORT = 2


def learned_alias_suggestions(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish a suggested Hangul key for each Latin key without an alias, for manual review.

    The returned rows also flag whether labels cover the suggestion and, if so, if it is correct.
    """
    registry, aliases, labels = read_tables(
        spark, source, "vendor_registry", "vendor_aliases", "vendor_labels"
    )
    name_keys, alias_pairs = run_concurrently(
        spark,
        lambda: materialize(
            normalize_records(registry).select("record_id", "norm_key"), "name_keys"
        ),
        lambda: materialize(alias_keys(aliases).distinct(), "alias_keys"),
    )
    suggestions = publish_table(
        suggest_aliases(name_keys, alias_pairs), output, ALIAS_SUGGESTIONS
    )
    return _evaluate_suggestions(
        suggestions, name_keys.join(labels.dropna(), "record_id")
    )


def suggest_aliases(name_keys: DataFrame, alias_pairs: DataFrame) -> DataFrame:
    """Return (`latin_key`, `suggested_key`) for each Latin `norm_key` not in any alias pair.

    Each n-gram maps to one candidate: the most frequently registered Hangul key containing it.
    A Latin key's n-grams vote for their candidates, weighted by inverse key frequency. The cost
    is linear in the number of names, even when many of them end in the same industry term.
    """
    symmetric_pairs = alias_pairs.union(alias_pairs.select("b", "a"))
    examples = symmetric_pairs.filter(_is_latin("a") & has_hangul("b")).toDF(
        "latin", "hangul"
    )
    keys = name_keys.groupBy("norm_key").agg(
        F.min("record_id").alias("key_id"), F.count("*").alias("records")
    )
    unmatched = keys.join(
        symmetric_pairs.selectExpr("a AS norm_key").distinct(), "norm_key", "left_anti"
    )
    query_keys = unmatched.filter(_is_latin("norm_key")).selectExpr(
        "norm_key AS latin_key", "key_id"
    )
    romanization, suffixes, latin_keys = run_concurrently(
        name_keys.sparkSession,
        lambda: learn_romanization(examples),
        lambda: materialize(learn_suffixes(examples), "endings"),
        lambda: materialize(query_keys, "latin_keys"),
    )

    hangul_keys = keys.filter(has_hangul("norm_key"))
    suffix = F.right("latin_key", F.lit(_SUFFIX_LENGTH))
    # Size estimates ignore the n-gram explode's fan-out, so this side must never be broadcast.
    query_ngrams = latin_keys.select(
        "key_id", _explode_ngrams(F.col("latin_key"), suffix)
    ).hint("merge")
    top_candidates = (
        lookup(
            query_ngrams,
            _build_candidate_index(hangul_keys, romanization, suffixes),
            "stretch",
            "inner",
        )
        .groupBy("key_id", "nominee")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("key_id")
        .agg(F.max(F.struct("votes", "nominee"))["nominee"].alias("nominee"))
    )
    names = hangul_keys.selectExpr("key_id AS nominee", "norm_key AS suggested_key")
    suggestions = latin_keys.join(
        lookup(top_candidates, names, "nominee"), "key_id", "left"
    )
    return suggestions.select("latin_key", "suggested_key")


def learn_romanization(examples: DataFrame) -> list[list[str]]:
    """Learn the romanization of each initial, vowel and final from (`latin`, `hangul`) key pairs.

    Both names in a pair are assumed to start with the same sound. An initial maps to the longest
    prefix shared by most Latin names whose Hangul name starts with it. Stripping that prefix
    exposes the vowel, then the final. Each distinct first syllable has equal weight, so a common
    prefix that is translated rather than transliterated cannot dominate.
    """
    prefix_counts = examples.groupBy(
        F.left("hangul", F.lit(1)).alias("syllable"),
        F.left("latin", F.lit(len(_SYLLABLE_PARTS) * _MAX_ROMANIZATION_LENGTH)).alias(
            "rest"
        ),
    ).count()
    totals = prefix_counts.groupBy("syllable").agg(F.sum("count").alias("total"))
    shares = lookup(prefix_counts, totals, "syllable").withColumn(
        "share", F.expr("count / total")
    )
    remaining = materialize(shares, "name_starts")

    romanization = []
    for part, (_, jamo_count) in enumerate(_SYLLABLE_PARTS):
        jamo = _jamo_index(F.col("syllable"), part)
        lengths = F.sequence(
            F.lit(0), F.least(F.length("rest"), F.lit(_MAX_ROMANIZATION_LENGTH))
        )
        support = (
            remaining.withColumn("length", F.explode(lengths))
            .groupBy(jamo.alias("letter"), F.left("rest", "length").alias("start"))
            .agg(F.sum(F.col("share").cast("decimal(18,12)")).alias("support"))
            .withColumn("everyone", F.max("support").over(Window.partitionBy("letter")))
        )
        majority_prefixes = (
            support.filter("2 * support > everyone")
            .groupBy("letter")
            .agg(F.max("start"))
        )
        prefix_by_jamo = dict(majority_prefixes.collect())
        romanization.append(
            [prefix_by_jamo.get(index, "") for index in range(jamo_count)]
        )
        romanized = _spelling(romanization[part], jamo)
        remaining = remaining.filter(F.startswith("rest", romanized)).withColumn(
            "rest", F.substr("rest", F.length(romanized) + 1)
        )
    return romanization


def learn_suffixes(examples: DataFrame) -> DataFrame:
    """Return the most frequent Latin suffix (`ending`) and its `confidence` per Hangul `cue`."""
    suffix_counts = (
        examples.select(_explode_cues("hangul").alias("cue"), "latin")
        .groupBy("cue", F.right("latin", F.lit(_SUFFIX_LENGTH)).alias("ending"))
        .count()
    )
    most_frequent = F.max(F.struct("count", "ending"))
    return (
        suffix_counts.groupBy("cue")
        .agg(
            most_frequent.alias("best"),
            (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
        )
        .filter(F.col("best.count") >= _MIN_SUPPORT)
        .select("cue", "best.ending", "confidence")
    )


def romanize(key: str, romanization: list[list[str]]) -> Column:
    """Transliterate the Hangul syllables in column `key` to Latin letters."""

    def romanize_char(character: Column) -> Column:
        parts = (
            _spelling(table, _jamo_index(character, i))
            for i, table in enumerate(romanization)
        )
        return F.when(
            F.ascii(character) >= _FIRST_SYLLABLE, F.concat(*parts)
        ).otherwise(character)

    return F.array_join(F.transform(F.split(key, ""), romanize_char), "")


def _jamo_index(syllable: Column, part: int) -> Column:
    stride, jamo_count = _SYLLABLE_PARTS[part]
    return ((F.ascii(syllable) - _FIRST_SYLLABLE) / stride).cast("int") % jamo_count


def _spelling(table: list[str], jamo: Column) -> Column:
    return F.get(F.split(F.lit(",".join(table)), ","), jamo)


def _is_latin(key: str) -> Column:
    return (F.col(key) != "") & ~has_hangul(key)


def _explode_cues(key: str) -> Column:
    """Explode a key into its first syllable and last two, where translated words usually occur."""
    prefix = F.left(key, F.lit(1))
    suffix = F.right(key, F.lit(2))
    return F.explode(
        F.array(F.concat(prefix, F.lit("-")), F.concat(F.lit("-"), suffix))
    )


def _build_candidate_index(
    hangul_keys: DataFrame, romanization: list[list[str]], suffixes: DataFrame
) -> DataFrame:
    """Map each romanized n-gram (`stretch`) to a candidate id (`nominee`) and weight (`vote`)."""
    keys_with_suffix = (
        lookup(
            hangul_keys.withColumn("cue", _explode_cues("norm_key")), suffixes, "cue"
        )
        .groupBy(*hangul_keys.columns)
        .agg(F.max(F.struct("confidence", "ending"))["ending"].alias("ending"))
    )
    preference = F.struct("records", -F.length("norm_key"), "key_id")
    candidates = (
        with_column_no_inline(keys_with_suffix, "preference", preference)
        .select(
            "preference",
            _explode_ngrams(romanize("norm_key", romanization), F.col("ending")),
        )
        .groupBy("stretch")
        .agg(
            F.max("preference")["key_id"].alias("nominee"),
            (1 / F.count("*")).cast("decimal(8,6)").alias("vote"),
        )
    )
    return materialize(candidates, "nominees")


def _explode_ngrams(text: Column, suffix: Column) -> Column:
    """Explode `text` into character n-grams (`stretch`), hashed both with and without `suffix`."""
    anchored = F.concat(F.lit("^"), text)
    patterns = (F.lit(f"(?=(.{{{length}}}|^.+))") for length in _NGRAM_LENGTHS)
    ngrams = F.concat(
        *(F.regexp_extract_all(anchored, pattern) for pattern in patterns)
    )
    suffixes = F.array_compact(F.array(F.lit(""), suffix))
    hashes = F.transform(
        suffixes, lambda s: F.transform(ngrams, lambda ngram: F.xxhash64(ngram, s))
    )
    return F.explode(F.array_distinct(F.flatten(hashes))).alias("stretch")


def _evaluate_suggestions(suggestions: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add `correct` (the keys share a label) and `judged` (a correct Hangul key exists)."""
    key_labels = materialize(
        labelled.select("norm_key", LABEL_COLUMN).distinct(), "key_labels"
    )
    hangul_keys = key_labels.filter(has_hangul("norm_key")).toDF(
        "suggested_key", LABEL_COLUMN
    )
    hangul_labels = hangul_keys.select(LABEL_COLUMN).distinct()
    evaluable_keys = lookup(
        key_labels.toDF("latin_key", LABEL_COLUMN),
        hangul_labels,
        LABEL_COLUMN,
        "left_semi",
    )
    outcomes = (
        lookup(evaluable_keys, suggestions, "latin_key", "inner")
        .join(
            hangul_keys.withColumn("shared", F.lit(True)),
            ["suggested_key", LABEL_COLUMN],
            "left",
        )
        .groupBy("latin_key")
        .agg((F.count("shared") > 0).alias("correct"))
    )
    return suggestions.join(outcomes, "latin_key", "left").select(
        "latin_key",
        "suggested_key",
        F.col("correct").isNotNull().alias("judged"),
        "correct",
    )
