"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of corpus tables, and
processes the full output of the previous stage. All but the last return rows of `docs` unmodified
and preserve the input schema. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbledger.llm import recipe
from plumbledger.llm.decontamination import drop_contaminated
from plumbledger.llm.language_id import filter_by_language, fit_language_profiles
from plumbledger.llm.mixing import assign_cyclic_weights, mix_sources
from plumbledger.llm.recipe import held_out, read_corpus_table
from plumbledger.llm.simhash import drop_near_duplicates
from plumbledger.llm.token_files import read_token_files, write_token_files
from plumbledger.llm.tokenization import tokenizer_path
from plumbledger.sources.workspace import materialize, new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no dominant language.

    Language profiles are fitted on rows with a `lang` label; without any, the result is empty.
    """
    return filter_by_language(
        docs, fit_language_profiles(docs.filter(~held_out(recipe.LANGUAGE_ID_FOLDS)))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap; rows with null text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    weights = assign_cyclic_weights(docs, recipe.SOURCE_WEIGHTS)
    return mix_sources(docs, weights, recipe.MIX_RATIO, recipe.MAX_COPIES)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files, then read back their index."""
    output_path = output or new_scratch_path(spark, "tokens")
    write_token_files(
        docs, output_path, tokenizer_path(recipe.OUTPUT_TOKENIZER), recipe.END_ID
    )
    return read_token_files(spark, output_path, with_ids=False)


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet.

    Token files are written to `output`, or by default to a temporary path that lasts only as
    long as the application.
    """
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage_fn = partial(stage, output=output) if stage is write_tokens else stage
        docs = materialize(stage_fn(spark, docs, sf_dir), name)
    return docs
