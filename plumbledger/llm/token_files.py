"""Read and write a corpus as range-coded token id files, sorted by ascending `doc_id`.

A location contains `.tokens` files and a Parquet `manifest` that lists them in order with their
starting token offsets. The manifest is written last, and files not listed in it are ignored.

File layout: `_MAGIC`, the length and CRC-32 of the index, the index, then the blocks. The index is
a zlib-compressed int64 array of the document count, document ids, null mask for those ids,
document lengths and block sizes in bytes.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from plumbledger.llm import shared_files
from plumbledger.llm.arrays import lengths_to_bounds
from plumbledger.llm.batches import rebatch_by_bytes, sanitize_text
from plumbledger.llm.range_coder import CorruptBlockError, decode_blocks, encode_blocks
from plumbledger.llm.tokenization import (
    ENCODING_BATCH_BYTES,
    PieceEncoder,
    broadcast_tokenizer,
)
from plumbledger.sources import filesystem
from plumbledger.sources.workspace import materialize

FILE_IDS = 8_000_000
MANIFEST = "manifest"

_MAGIC = b"PLTOKEN1"
_PREAMBLE = "<8sII"
_PREAMBLE_BYTES = struct.calcsize(_PREAMBLE)

# (document ids, document lengths, concatenated token ids)
_EncodedDocs = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    location: str,
    tokenizer_file: str,
    eos_id: int,
    file_ids: int = FILE_IDS,
) -> DataFrame:
    """Tokenize each text in full, append `eos_id`, write the files and return their manifest.

    Output rolls over to a new file after the batch that brings it to `file_ids` tokens. Null or
    empty text is encoded as just `eos_id`. Every row is written: null ids sort first, and rows
    with the same id are ordered by the XXH64 of their text. Other columns are ignored, and empty
    input produces an empty manifest. Raises `FileExistsError` if a manifest already exists.
    """
    spark = docs.sparkSession
    location = filesystem.qualify_path(spark, location)
    if filesystem.exists(spark, f"{location}/{MANIFEST}"):
        raise FileExistsError(f"{location} already holds token files")
    get_encoder = broadcast_tokenizer(spark, tokenizer_file)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rebatched = rebatch_by_bytes(batches, ENCODING_BATCH_BYTES)
        encoded = (_encode_batch(batch, get_encoder(), eos_id) for batch in rebatched)
        return map(
            partial(_write_file, location),
            count(),
            _group_into_files(encoded, file_ids),
        )

    schema = "part long, number long, file string, n_docs long, n_tokens long"
    files = materialize(
        _sort_by_doc_id(docs).mapInArrow(write_partition, schema), "token_files"
    )
    _with_start_offsets(files).write.parquet(f"{location}/{MANIFEST}")
    return spark.read.parquet(f"{location}/{MANIFEST}")


def read_token_files(
    spark: SparkSession, location: str, with_ids: bool = True
) -> DataFrame:
    """Read token files as `doc_id`, `start`, `n_tokens`, `ids_crc32` and, optionally, `ids`.

    `start` is the document's token offset in the corpus. The checksum covers its token ids as
    little-endian 32-bit integers. A corrupt file fails the job with `CorruptBlockError`.
    """
    location = filesystem.qualify_path(spark, location)
    files = spark.read.parquet(f"{location}/{MANIFEST}").select("file", "start")
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return files.repartition(max(1, min(max_partitions, files.count()))).mapInArrow(
        partial(_read_files, location, with_ids), schema + ", ids array<int>" * with_ids
    )


def read_token_file(path: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a file's document ids, bounds and token ids. Usable in data loaders without Spark."""
    content = memoryview(shared_files.map_file(path))
    if len(content) < _PREAMBLE_BYTES:
        raise CorruptBlockError(f"{path} is cut short")
    magic, index_size, checksum = struct.unpack_from(_PREAMBLE, content)
    compressed_index = content[_PREAMBLE_BYTES : _PREAMBLE_BYTES + index_size]
    if magic != _MAGIC or zlib.crc32(compressed_index) != checksum:
        raise CorruptBlockError(f"the index of {path} is damaged")
    index = np.frombuffer(zlib.decompress(compressed_index), "<i8")
    doc_ids, null_mask, lengths, block_sizes = np.split(
        index[1:], index[0] * np.arange(1, 4)
    )
    block_bounds = (
        lengths_to_bounds(block_sizes) + _PREAMBLE_BYTES + index_size
    ).tolist()
    ids = decode_blocks([content[start:end] for start, end in pairwise(block_bounds)])
    return (
        pa.array(doc_ids, mask=null_mask.astype(bool)),
        lengths_to_bounds(lengths),
        ids,
    )


def _sort_by_doc_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort (`doc_id`, `text`).

    The source partition id is part of the range key, so duplicate rows do not add skew.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).withColumns({"content": F.xxhash64("text"), "origin": F.spark_partition_id()})
    partitioned = keyed.repartitionByRange("doc_id", "content", "origin")
    return partitioned.sortWithinPartitions("doc_id", "content").select(
        "doc_id", "text"
    )


def _encode_batch(
    batch: pa.RecordBatch, encoder: PieceEncoder, eos_id: int
) -> _EncodedDocs:
    ids, bounds = encoder.ids(batch["text"])
    # Copy the document ids so the buffer they share with the texts can be freed.
    doc_ids = pa.concat_arrays([batch["doc_id"]])
    ids = np.insert(ids, bounds[1:], eos_id)
    return doc_ids, np.diff(bounds) + 1, ids.astype(np.min_scalar_type(ids.max()))


def _group_into_files(
    encoded: Iterator[_EncodedDocs], file_ids: int
) -> Iterator[_EncodedDocs]:
    buffer: list[_EncodedDocs] = []

    def flush() -> _EncodedDocs:
        doc_ids, lengths, ids = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), np.concatenate(lengths), np.concatenate(ids)

    for batch in encoded:
        buffer.append(batch)
        if sum(len(ids) for _, _, ids in buffer) >= file_ids:
            yield flush()
    if buffer:
        yield flush()


def _write_file(location: str, number: int, load: _EncodedDocs) -> pa.RecordBatch:
    doc_ids, lengths, ids = load
    blocks = encode_blocks(ids)
    null_mask = doc_ids.is_null().to_numpy(zero_copy_only=False)
    block_sizes = [len(block) for block in blocks]
    index = np.concatenate(
        [[len(lengths)], doc_ids.fill_null(0), null_mask, lengths, block_sizes]
    )
    compressed_index = zlib.compress(index.astype("<i8"), 1)
    partition = TaskContext.get().partitionId()
    name = shared_files.unique_name(f"{partition:07d}-{number:04d}", "tokens")
    preamble = struct.pack(
        _PREAMBLE, _MAGIC, len(compressed_index), zlib.crc32(compressed_index)
    )
    shared_files.write_file(
        f"{location}/{name}", [preamble + compressed_index, b"".join(blocks)]
    )
    entry = dict(
        part=partition, number=number, file=name, n_docs=len(lengths), n_tokens=len(ids)
    )
    return pa.RecordBatch.from_pylist([entry])


def _with_start_offsets(files: DataFrame) -> DataFrame:
    """Add each file's starting token offset using a two-stage cumulative sum.

    Only the sum over per-partition totals runs in a single task.
    """

    def sum_prior_tokens(window: WindowSpec) -> Column:
        return F.sum("n_tokens").over(window) - F.col("n_tokens")

    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    offsets = totals.select(
        "part", sum_prior_tokens(Window.orderBy("part")).alias("earlier")
    )
    start = F.col("earlier") + sum_prior_tokens(
        Window.partitionBy("part").orderBy("number")
    )
    return files.join(offsets, "part").select(
        "file", start.alias("start"), "n_docs", "n_tokens"
    )


def _read_files(
    location: str, with_ids: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        doc_ids, bounds, ids = read_token_file(f"{location}/{entry['file']}")
        columns = {
            "doc_id": doc_ids,
            "start": entry["start"] + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids_crc32": [
                zlib.crc32(ids[start:end]) for start, end in pairwise(bounds.tolist())
            ],
        }
        if with_ids:
            columns["ids"] = pa.ListArray.from_arrays(
                bounds.astype(np.int32), ids.view("<i4")
            )
        yield pa.record_batch(columns)
