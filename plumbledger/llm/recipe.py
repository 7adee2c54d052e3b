"""The standard recipe: configuration and inputs shared by the reports and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

OUTPUT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2

LANGUAGE_ID_FOLDS = 5
LANGUAGE_MODEL_FOLDS = 10

VECTOR_SCALE = 64
QUERY_SAMPLE_INTERVAL = 20
NEIGHBOURS = 20

SOURCE_WEIGHTS = (5, 2, 1)
MIX_RATIO = 1.5
MAX_COPIES = 2

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_corpus_table(
    spark: SparkSession, source: str, name: str = "documents"
) -> DataFrame:
    """Read the table at `<source>/<name>.parquet`."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def held_out(n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. A null `doc_id` is always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )
