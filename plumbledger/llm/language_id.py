"""Span-level language identification.

A word is a run of letters in a single script, and its candidate languages are those that use that
script. Each word is scored against its candidates using character n-grams. Viterbi decoding then
selects the best language sequence for the whole text, with a penalty for each language switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.llm.arrays import segment_ids, run_bounds, segment_sums
from plumbledger.llm.batches import (
    rebatch_by_bytes,
    to_list_array,
    to_struct_array,
    make_text_udf,
    sanitize_text,
)
from plumbledger.llm.scripts import SCRIPT_CLASSES, script_classes
from plumbledger.llm.viterbi import viterbi
from plumbledger.llm.words import code_points, split_by_class

UNDETERMINED = "und"
SWITCH_PENALTY = 16.0
MIN_SCORE = 0.5

# The model has one weight per language and hash bucket, regardless of corpus size.
MAX_LANGUAGES = 256
BUCKET_BITS = 16
MAX_NGRAM_LENGTH = 4

# A language is a candidate for the scripts that make up at least this fraction of its words.
MIN_SCRIPT_SHARE = 0.01

# Per-word penalties: the cap for a candidate language, and the fixed penalty for a non-candidate.
_WORD_EVIDENCE = 10.0
_EXCLUSION_PENALTY = 1000.0

_POOLED_SHARE = 0.01
_N_BUCKETS = 1 << BUCKET_BITS
_N_FEATURES = _N_BUCKETS + 1 + SCRIPT_CLASSES
_SCORES_BYTES = 32 << 20

_PREDICTION_SCHEMA = """struct<
    lang_pred: string, lang_score: double,
    lang_spans: array<struct<lang: string, start: long, end: long>>
>"""


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram log probabilities and script usage for `languages`, ordered most frequent first."""

    languages: list[str]
    gram_weights: np.ndarray
    uses_script: np.ndarray


def fit_language_profiles(labelled_df: DataFrame) -> LanguageProfiles:
    """Fit profiles from the n-gram and script counts of every `text` with a non-null `lang`.

    Rows are not deduplicated, and empty input produces profiles with no languages. Raises
    `ValueError` if there are more than `MAX_LANGUAGES` distinct labels.
    """
    df = labelled_df.filter(F.col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    label_counts = df.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    languages = [row.lang for row in label_counts.take(MAX_LANGUAGES + 1)]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"`lang` has more than {MAX_LANGUAGES} different values")
    partial_counts = df.mapInArrow(
        partial(_count_features, languages), "cell long, count long"
    )
    cells = partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros((len(languages), _N_FEATURES))
    counts.put(cells["cell"].to_numpy(), cells["count"].to_numpy())

    ngrams = _normalize_counts(counts[:, :_N_BUCKETS])
    scripts = _normalize_counts(counts[:, -SCRIPT_CLASSES:])
    # Smooth with the pooled distribution so unseen n-grams score the same in low- and
    # high-resource languages.
    smoothed = (
        ngrams + _POOLED_SHARE * ngrams.sum(axis=0) / max(len(languages), 1) + 1e-12
    )
    weights = np.pad(np.log(smoothed.T), ((0, 1), (0, 0))).astype(np.float32, order="C")
    return LanguageProfiles(languages, weights, scripts.T >= MIN_SCRIPT_SHARE)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add `lang_pred`, `lang_score` and `lang_spans` (code point offsets), based only on `text`.

    `lang_pred` is the language whose spans cover the most letters, with ties broken by training
    frequency. `lang_score` is its fraction of the letters times its probability on those spans.
    Letters in a script that no language uses are not attributed to any language. The result is
    `und` with score 0 and no spans if the text is null or has no letters, or `profiles` is empty.
    """
    prediction = _prediction_column(docs.sparkSession, profiles, switch_penalty)
    return docs.withColumns(
        {c: prediction[c] for c in ("lang_pred", "lang_score", "lang_spans")}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = MIN_SCORE,
    languages: list[str] | None = None,
) -> DataFrame:
    """Keep the rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to every language in `profiles`. Rows are returned unchanged.
    """
    pred = _prediction_column(docs.sparkSession, profiles, SWITCH_PENALTY)
    allowed = set(profiles.languages if languages is None else languages) - {
        UNDETERMINED
    }
    return docs.filter(
        pred.lang_pred.isin(sorted(allowed)) & (pred.lang_score >= min_score)
    )


def _prediction_column(
    spark: SparkSession, profiles: LanguageProfiles, switch_penalty: float
) -> Column:
    if not profiles.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            _PREDICTION_SCHEMA
        )
    model_bc = spark.sparkContext.broadcast((vars(profiles), script_classes()))
    batch_bytes = _SCORES_BYTES // max(len(profiles.languages), 8)
    return make_text_udf(
        partial(_identify_batch, model_bc, switch_penalty),
        _PREDICTION_SCHEMA,
        batch_bytes,
    )("text")


def _identify_batch(
    shipped: Broadcast, switch_penalty: float, texts: pa.Array
) -> pa.Array:
    fields, classes = shipped.value
    profiles = LanguageProfiles(**fields)
    words = split_by_class(texts, classes)
    vocab, word_ids = words.distinct()
    candidates = profiles.uses_script[_word_scripts(vocab, classes)]
    scores = _score_words(vocab, profiles.gram_weights, candidates).take(
        word_ids, axis=0
    )
    labels = viterbi(scores, words.bounds, switch_penalty)
    doc = segment_ids(words.bounds)

    span_bounds = run_bounds(doc, labels)
    lengths = words.ends - words.starts
    first = span_bounds[:-1]
    last = span_bounds[1:] - 1
    doc, span_labels = doc[first], labels[first]
    letter_counts, logits = np.zeros((2, len(texts), len(profiles.languages)))
    np.add.at(
        letter_counts,
        (doc, span_labels),
        segment_sums(lengths * candidates.any(axis=1).take(word_ids), span_bounds),
    )
    top_label = letter_counts.argmax(axis=1)
    total_letters = segment_sums(lengths, words.bounds)
    is_top = span_labels == top_label[doc]
    np.add.at(
        logits, doc[is_top], np.add.reduceat(scores, first, dtype=np.float64)[is_top]
    )
    likelihoods = np.exp(logits - logits.max(axis=1, keepdims=True))
    probability = likelihoods[np.arange(len(texts)), top_label] / likelihoods.sum(
        axis=1
    )

    names = pa.array([*profiles.languages, UNDETERMINED])
    start, end = (
        np.stack([words.starts[first], words.ends[last]]) - words.text_bounds[doc]
    )
    return to_struct_array(
        lang_pred=names.take(
            np.where(total_letters > 0, top_label, len(profiles.languages))
        ),
        lang_score=probability
        * letter_counts.max(axis=1)
        / np.maximum(total_letters, 1),
        lang_spans=to_list_array(
            doc,
            len(texts),
            to_struct_array(lang=names.take(span_labels), start=start, end=end),
        ),
    )


def _score_words(
    words: pa.Array, gram_weights: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Compute each word's log likelihood per language, relative to its best candidate."""
    ngrams, bounds = _ngram_buckets(words)
    scores = np.add.reduceat(
        sum(gram_weights.take(ngram, axis=0) for ngram in ngrams), bounds[:-1]
    )
    # Overlapping n-grams count the same evidence several times, so scale the scores down.
    scores /= MAX_NGRAM_LENGTH
    scores -= scores.max(axis=1, keepdims=True, where=candidates, initial=-np.inf)
    return np.where(
        candidates, np.maximum(scores, -_WORD_EVIDENCE), -_EXCLUSION_PENALTY
    )


def _ngram_buckets(words: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the n-gram of each length at each character to a bucket (`_N_BUCKETS` if none fits)."""
    codes, bounds = code_points(
        pc.binary_join_element_wise("", pc.utf8_lower(words), "", " ")
    )
    remaining = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    state = np.zeros(len(codes), np.uint32)
    ngrams = []
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        state = (state + np.roll(codes, 1 - length)) * np.uint32(0x9E3779B1)
        ngrams.append(
            np.where(remaining >= length, state >> (32 - BUCKET_BITS), _N_BUCKETS)
        )
        state ^= state >> 15
    return ngrams, bounds


def _word_scripts(words: pa.Array, classes: np.ndarray) -> np.ndarray:
    codes, bounds = code_points(words)
    return classes[codes[bounds[:-1]]]


def _count_features(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    classes = script_classes()
    counts = np.zeros((len(languages), _N_FEATURES))
    for batch in rebatch_by_bytes(batches):
        for language in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            vocab, word_ids = split_by_class(texts, classes).distinct()
            word_counts = np.bincount(word_ids).astype(float)
            ngrams, bounds = _ngram_buckets(vocab)
            row, weights = counts[languages.index(language.as_py())], np.repeat(
                word_counts, np.diff(bounds)
            )
            row += sum(np.bincount(ngram, weights, _N_FEATURES) for ngram in ngrams)
            row[-SCRIPT_CLASSES:] += np.bincount(
                _word_scripts(vocab, classes), word_counts, SCRIPT_CLASSES
            )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts.take(cells).astype(np.int64)})


def _normalize_counts(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
