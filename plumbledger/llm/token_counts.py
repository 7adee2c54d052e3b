"""Exact token counts, for sizing a corpus and finding documents that exceed a context window."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbledger.llm.batches import make_text_udf
from plumbledger.llm.tokenization import ENCODING_BATCH_BYTES, broadcast_tokenizer


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = ENCODING_BATCH_BYTES
) -> DataFrame:
    """Add `n_bytes` and `n_tokens` columns for each text, using the tokenizer in `tokenizer_file`.

    Texts are split at safe boundaries and encoded in batches of about `batch_bytes`; only the
    counts are returned to the JVM. No special tokens, padding or truncation are applied. Special
    token strings within a text get the tokenizer's default handling. Both counts are 0 for null
    or empty text.
    """
    get_encoder = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    n_tokens = make_text_udf(
        lambda texts: pa.array(get_encoder().lengths(texts)), "long", batch_bytes
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens("text")})
