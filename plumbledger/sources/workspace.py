"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage, and gives the optimizer accurate
size statistics.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from plumbledger.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders: dict[tuple[str, str], str] = {}
_folders_lock = threading.Lock()
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return f"file://{tempfile.gettempdir()}"
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path scoped to the enclosing `scratch_block`, or else to the application."""
    return f"{_block_folder.get() or _get_session_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_block(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in this context when it exits.

    Long-running jobs wrap each unit of work in it so that scratch data does not accumulate.
    """
    with filesystem.temporary_folder(spark, _get_session_folder(spark)) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def materialize(rows: DataFrame, label: str = "rows") -> DataFrame:
    """Eagerly write `rows` to a scratch Parquet table and read it back."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_session_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    with _folders_lock:
        if cache_key not in _folders:
            _folders[cache_key] = filesystem.create_session_folder(spark, parent)
    return _folders[cache_key]
