"""Write and memory-map binary files in a directory shared by all executors.

Each task attempt writes to a unique file name and returns that name as a row. Spark keeps the rows
of only one attempt, so a partial file left by a lost executor is never read.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs


def unique_name(stem: str, suffix: str) -> str:
    """Return a file name that is unique across task attempts."""
    return f"{stem}-{uuid.uuid4().hex}.{suffix}"


def write_file(path: str, chunks: Iterable[bytes]) -> None:
    """Write the chunks sequentially to a new file."""
    with _open_output_stream(path) as file:
        for chunk in chunks:
            file.write(chunk)


def map_file(path: str) -> pa.Buffer:
    """Return a file's contents, memory-mapped if locally mounted or downloaded if remote."""
    filesystem, fs_path = _resolve_filesystem(path)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with (
        pa.memory_map(fs_path) if is_local else filesystem.open_input_file(fs_path)
    ) as file:
        return file.read_buffer()


def write_arrays(path: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write named one-dimensional arrays as an uncompressed Arrow file."""
    table = pa.table(
        {
            name: pa.ListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    with _open_output_stream(path) as file, pa.ipc.new_file(
        file, table.schema
    ) as writer:
        writer.write_table(table)


def map_arrays(path: str) -> dict[str, np.ndarray | pa.StringArray]:
    """Load the arrays written by `write_arrays` as read-only views of the file."""
    batch = pa.ipc.open_file(map_file(path)).get_batch(0)
    arrays = {name: batch[name].values for name in batch.schema.names}
    return {
        n: a if pa.types.is_string(a.type) else a.to_numpy() for n, a in arrays.items()
    }


def _open_output_stream(path: str) -> pa.NativeFile:
    filesystem, fs_path = _resolve_filesystem(path)
    filesystem.create_dir(fs_path.rpartition("/")[0])
    return filesystem.open_output_stream(fs_path, compression=None)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), os.path.abspath(path.removeprefix("file:"))
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
