"""Helpers for processing text in Arrow batches of similar byte size, split on row boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. Shared by all operators."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap `func` in an Arrow UDF that passes it sanitized texts, about `batch_bytes` per call."""

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[rows]) for rows in byte_slices(texts, batch_bytes)]
        )

    udf = F.arrow_udf(apply_in_batches, return_type)
    return lambda column: udf(sanitize_text(column))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds up to about `batch_bytes` of the `text` column."""
    for batch in batches:
        if batch.num_rows:
            yield from (batch[rows] for rows in byte_slices(batch["text"], batch_bytes))


def byte_slices(texts: pa.Array, batch_bytes: int) -> list[slice]:
    """Return row slices of similar byte size; none exceeds `batch_bytes` by more than one text."""
    _, bounds = text_bytes(texts)
    n_slices = -(-int(bounds[-1]) // batch_bytes)
    split_points = np.searchsorted(
        bounds, np.linspace(0, bounds[-1], n_slices + 1)[1:-1]
    )
    starts = [0, *np.unique(split_points[split_points < len(texts)]).tolist()]
    return list(map(slice, starts, [*starts[1:], len(texts)]))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the row bounds of a non-null string or binary array."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    dtype = np.dtype(
        np.int64 if texts.type in (pa.large_string(), pa.large_binary()) else np.int32
    )
    bounds = np.frombuffer(
        offsets, dtype, len(texts) + 1, texts.offset * dtype.itemsize
    )
    byte_view = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
    return byte_view, bounds.astype(np.int64) - bounds[0]


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and row bounds. This is the inverse of `text_bytes`."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from named columns."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    parent_indices: np.ndarray, n_rows: int, values: pa.Array
) -> pa.ListArray:
    """Group `values` into `n_rows` lists by `parent_indices`, which must be sorted ascending."""
    bounds = np.searchsorted(parent_indices, np.arange(n_rows + 1))
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)
