"""Shuffle large numbers of small integer rows as a few compressed blocks.

A Spark row costs tens of bytes and about a microsecond; a row in a packed block costs a few bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from plumbledger.llm.arrays import run_bounds

PACKED_BLOCK_SCHEMA = "task int, rows int, columns array<binary>"

_ARROW_SCHEMA = pa.schema(
    {"task": pa.int32(), "rows": pa.int32(), "columns": pa.list_(pa.binary())}
)


def pack_partitions(
    partition_ids: np.ndarray, delta_col: np.ndarray, *other_cols: np.ndarray
) -> pa.RecordBatch:
    """Pack int64 columns into one block per target partition, preserving row order.

    `delta_col` is delta-encoded, so it compresses well if it is mostly ascending.
    """
    order = np.argsort(
        partition_ids.astype(np.min_scalar_type(partition_ids.max(initial=0))),
        kind="stable",
    )
    partition_ids, delta_col, *other_cols = (
        column.take(order) for column in (partition_ids, delta_col, *other_cols)
    )
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, stop in pairwise(run_bounds(partition_ids).tolist()):
        columns = [
            np.diff(delta_col[start:stop], prepend=0),
            *(c[start:stop] for c in other_cols),
        ]
        packed = [_pack(column, compressor) for column in columns]
        blocks.append(
            {"task": partition_ids[start], "rows": stop - start, "columns": packed}
        )
    return pa.RecordBatch.from_pylist(blocks, _ARROW_SCHEMA)


def shuffle_and_apply(
    blocks: DataFrame,
    n_partitions: int,
    func: Callable[[int, Iterator[Sequence[np.ndarray]]], Iterator[pa.RecordBatch]],
    schema: str,
    batch_size: int = 1_000_000,
) -> DataFrame:
    """Shuffle `blocks` and call `func(partition_id, batches)` on every partition.

    Each batch is a sequence of unpacked columns with about `batch_size` rows.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return func(
            TaskContext.get().partitionId(), _iter_unpacked_batches(batches, batch_size)
        )

    return blocks.repartitionById(n_partitions, "task").mapInArrow(
        process_partition, schema
    )


def cleanup_shuffle(collected_df: DataFrame) -> None:
    """Remove a collected DataFrame's shuffle files without waiting for garbage collection."""
    collected_df._jdf.queryExecution().toRdd().cleanShuffleDependencies(True)


def _iter_unpacked_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[list[np.ndarray]]:
    decompressor = zstandard.ZstdDecompressor()
    buffer = []
    buffered_rows = 0

    def flush() -> list[np.ndarray]:
        columns = [np.concatenate(parts) for parts in zip(*buffer)]
        buffer.clear()
        return columns

    for batch in batches:
        for count, packed in zip(batch["rows"].to_pylist(), batch["columns"]):
            deltas, *other_cols = (
                _unpack(column, count, decompressor) for column in packed.as_py()
            )
            buffer.append([np.cumsum(deltas), *other_cols])
            buffered_rows += count
            if buffered_rows >= batch_size:
                buffered_rows = 0
                yield flush()
    if buffer:
        yield flush()


def _pack(column: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Varint-encode and compress a column, using seven data bits and a continuation bit per byte.

    Bytes are stored in planes: every value's first byte, then the second bytes, and so on.
    """
    stream, parts = compressor.compressobj(), []
    remaining = column.astype(np.int64, copy=False).view(np.uint64)
    while len(remaining):
        has_more = remaining > 127
        plane = remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) * 128
        parts += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
        remaining = remaining.compress(has_more) >> 7
    return b"".join([*parts, stream.flush()])


def _unpack(
    packed: bytes, count: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    planes = np.frombuffer(decompressor.decompressobj().decompress(packed), np.uint8)
    column = (planes[:count] & 127).astype(np.int64)
    rows = np.flatnonzero(planes[:count] > 127)
    planes = planes[count:]
    shift = 7
    while len(rows):
        plane = planes[: len(rows)]
        planes = planes[len(rows) :]
        column[rows] |= (plane & 127).astype(np.int64) << shift
        rows = rows.compress(plane > 127)
        shift = shift + 7
    return column
