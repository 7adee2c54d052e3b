"""Detect and redact personally identifiable information (PII).

Regex patterns detect fixed-format PII. A skip-chain conditional random field (CRF) adds names,
street addresses and secrets, which can only be identified from context: once "Dr. Okafor" is
labelled as a name, so is a bare "Okafor" anywhere in the same document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from plumbledger.llm import skip_chain
from plumbledger.llm.arrays import concat_ranges, run_bounds
from plumbledger.llm.batches import (
    to_list_array,
    to_struct_array,
    make_text_udf,
    sanitize_text,
)
from plumbledger.llm.pii_examples import Span, generate_annotated_example
from plumbledger.llm.pii_features import (
    LEXICON,
    N_FEATURES,
    Tokens,
    token_classes,
    build_token_graph,
)
from plumbledger.llm.pii_patterns import PATTERNS, find_pattern_spans
from plumbledger.llm.spans import replace_spans
from plumbledger.llm.training_samples import sample_training_rows

LABELS = ["other", "name", "address", "secret"]
KINDS = [*PATTERNS, *LABELS[1:]]

# Limits on the number of training documents and the length of each.
TRAINING_DOCUMENTS = 500
TRAINING_CHARACTERS = 4000
BACKGROUND_CHARACTERS = 1000

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"


def train_pii_model(
    annotated_docs: DataFrame,
    max_documents: int = TRAINING_DOCUMENTS,
    max_characters: int = TRAINING_CHARACTERS,
) -> skip_chain.Weights:
    """Train the CRF on a sample of documents with `pii` spans in the format returned by `find_pii`.

    Null spans are treated as empty, and kinds not in `LABELS` are labelled "other".
    """
    rows = _sample_documents(
        annotated_docs, max_documents, F.length("text") <= max_characters, "pii"
    )
    return _fit(
        [
            (text, [(s.kind, s.start, s.end) for s in spans or []])
            for text, spans in rows
        ]
    )


def train_synthetic_pii_model(
    docs: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> skip_chain.Weights:
    """Train the CRF without labelled data by injecting synthetic PII into a sample of `docs`.

    Documents with a cue word are excluded from the sample, since they may contain real PII.
    """
    cues = " ".join(
        words for kind, words in LEXICON.items() if kind not in ("plain", "copula")
    )
    has_cue = F.col("text").rlike(rf"(?iU)\b({'|'.join(cues.split())})\b")
    is_eligible = (F.length("text") <= BACKGROUND_CHARACTERS) & ~has_cue
    texts = list(
        dict.fromkeys(
            text for (text,) in _sample_documents(docs, max_documents, is_eligible)
        )
    )
    texts.append(" ".join(LEXICON["plain"].split()))
    return _fit(
        [
            generate_annotated_example(texts[n % len(texts)], n)
            for n in range(max_documents)
        ]
    )


def find_pii(docs: DataFrame, model: skip_chain.Weights) -> DataFrame:
    """Add a `pii` column with each full text's (`kind`, `start`, `end`) spans.

    Spans are ordered by kind, then start. Offsets are in code points and ends are exclusive. All
    pattern matches are kept; the model only adds tokens outside them. A null or empty text has no
    spans.
    """
    return docs.withColumn("pii", _spans(docs, model))


def redact_pii(docs: DataFrame, model: skip_chain.Weights) -> DataFrame:
    """Replace each `find_pii` span in `text` with a placeholder for its kind, such as `<email>`."""
    return docs.withColumn(
        "text", replace_spans("text", _spans(docs, model), "<{kind}>")
    )


def _sample_documents(
    docs: DataFrame, size: int, condition: Column, *extra_cols: str
) -> list[Row]:
    sample = sample_training_rows(docs, size, ["doc_id", "text"], condition)
    return sample.select(sanitize_text(), *extra_cols).collect()


def _fit(examples: list[tuple[str, list[Span]]]) -> skip_chain.Weights:
    texts = pa.array([text for text, _ in examples], pa.string())
    tokens, graph = build_token_graph(texts, token_classes())
    spans = [
        (row, LABELS.index(kind), start, end)
        for row, (_, example_spans) in enumerate(examples)
        for kind, start, end in example_spans
        if kind in LABELS
    ]
    row, label, start, end = _spans_to_columns(spans)
    first, count = _overlapping_tokens(tokens, row, start, end)
    labels = np.zeros(len(graph.features[0]), np.int64)
    labels[tokens.node[concat_ranges(first, count)]] = np.repeat(label, count)
    return skip_chain.fit(graph, labels, N_FEATURES, len(LABELS))


def _spans(docs: DataFrame, model: skip_chain.Weights) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (tuple(model), token_classes())
    )
    return make_text_udf(
        partial(_find_pii_batch, broadcast_model), _SPANS_SCHEMA, 1 << 19
    )("text")


def _find_pii_batch(shipped: Broadcast, texts: pa.Array) -> pa.Array:
    weights, classes = shipped.value
    pattern_spans = _spans_to_columns(
        [(row, KINDS.index(k), a, b) for row, k, a, b in find_pattern_spans(texts)]
    )
    tokens, graph = build_token_graph(texts, classes)
    marginals = skip_chain.marginals(graph, skip_chain.Weights(*weights))
    is_pii = tokens.has_evidence & (marginals[0].take(tokens.node) < 0.5)
    is_pii[
        concat_ranges(
            *_overlapping_tokens(
                tokens, pattern_spans[0], pattern_spans[2], pattern_spans[3]
            )
        )
    ] = False

    pii_indices = np.flatnonzero(is_pii)
    kind = marginals[1:, tokens.node[pii_indices]].argmax(axis=0) + len(PATTERNS)
    # Merge adjacent tokens with the same label on the same line into one span.
    runs = run_bounds(
        kind,
        pii_indices - np.arange(len(pii_indices)),
        np.cumsum(tokens.opens_line[pii_indices]),
    )
    first = pii_indices[runs[:-1]]
    last = pii_indices[runs[1:] - 1]
    model_spans = np.stack(
        [tokens.row[first], kind[runs[:-1]], tokens.start[first], tokens.end[last]]
    )

    spans = np.hstack([pattern_spans, model_spans])
    row, kind, start, end = spans[:, np.lexsort(spans[::-1])]
    return to_list_array(
        row,
        len(texts),
        to_struct_array(kind=pa.array(KINDS).take(kind), start=start, end=end),
    )


def _spans_to_columns(spans: list[tuple[int, int, int, int]]) -> np.ndarray:
    return np.array(spans, np.int64).reshape(-1, 4).T


def _overlapping_tokens(
    tokens: Tokens, row: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each span's first overlapping token index and its number of overlapping tokens."""
    first = np.searchsorted(
        tokens.row << 32 | tokens.end, row << 32 | start, side="right"
    )
    stop = np.searchsorted(tokens.row << 32 | tokens.start, row << 32 | end)
    return first, np.maximum(stop - first, 0)
