"""Reports that run each operator on a corpus directory with the standard recipe's settings.

The directory contains the Parquet tables `documents`, `benchmark`, `embeddings` and `pages`. Each
report covers its entire table and returns metrics and digests that can be compared across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.llm import recipe
from plumbledger.llm.decontamination import find_contamination
from plumbledger.llm.language_id import identify_languages, fit_language_profiles
from plumbledger.llm.language_model import score_documents, train_language_model
from plumbledger.llm.mixing import allocate_copies, assign_cyclic_weights
from plumbledger.llm.pii import find_pii, train_synthetic_pii_model
from plumbledger.llm.pii_patterns import PATTERNS
from plumbledger.llm.recipe import held_out, read_corpus_table
from plumbledger.llm.simhash import near_duplicate_groups
from plumbledger.llm.token_counts import count_tokens
from plumbledger.llm.token_files import read_token_files, write_token_files
from plumbledger.llm.tokenization import tokenizer_path
from plumbledger.llm.top_k import quantize, top_k_search
from plumbledger.llm.url_filter import (
    classify_urls,
    match_longest_rule,
    train_url_model,
)
from plumbledger.sources.workspace import new_scratch_path


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint (in hex) and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, source))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    tokenizer = tokenizer_path(recipe.COUNTING_TOKENIZER)
    counts = count_tokens(read_corpus_table(spark, source), tokenizer)
    over_limit = F.col("n_tokens") > recipe.CONTEXT_TOKENS
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII pattern match counts and digest, plus all spans as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    docs = read_corpus_table(spark, source)
    return find_pii(docs, train_synthetic_pii_model(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("pii")).alias("spans"),
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a model fitted on the 90% training split."""
    docs = read_corpus_table(spark, source)
    model_path = new_scratch_path(spark, "language_model")
    is_held_out = held_out(recipe.LANGUAGE_MODEL_FOLDS)
    train_language_model(docs.filter(~is_held_out), model_path)
    scores = score_documents(docs, model_path)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the 80% training split."""
    docs = read_corpus_table(spark, source)
    is_held_out = held_out(recipe.LANGUAGE_ID_FOLDS)
    return identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.size("lang_spans").alias("n_spans"),
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Return the top-k neighbours of every 20th embedding by quantized inner product."""
    vectors = read_corpus_table(spark, source, "embeddings").select(
        "vec_id", quantize("embedding", recipe.VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % recipe.QUERY_SAMPLE_INTERVAL == 0)
    return top_k_search(queries, vectors, recipe.NEIGHBOURS)


def token_file_index(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token files, then read back each document's location and checksum."""
    output_path = output or new_scratch_path(spark, "tokens")
    tokenizer = tokenizer_path(recipe.OUTPUT_TOKENIZER)
    write_token_files(
        read_corpus_table(spark, source), output_path, tokenizer, recipe.END_ID
    )
    return read_token_files(spark, output_path, with_ids=False)


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the word count each document adds to the mix, with its source's size and target."""
    docs = read_corpus_table(spark, source)
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    mix = allocate_copies(docs, weights, recipe.MIX_RATIO, recipe.MAX_COPIES)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    benchmark = read_corpus_table(spark, source, "benchmark")
    return find_contamination(read_corpus_table(spark, source), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked, training the model on URLs that match a rule."""
    pages = read_corpus_table(spark, source, "pages").select("page_id", "url")
    weights = train_url_model(
        pages.withColumn("verdict", match_longest_rule(recipe.URL_RULES).verdict)
    )
    classified = classify_urls(pages, weights, recipe.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )
