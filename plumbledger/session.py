"""Spark session setup and helpers for running independent actions concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Jobs run many short queries with similar stages, so use a larger codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A task falls back to sorting once it reaches this many open writers, so two partitions need three.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 3

_active_writers: list[SparkSession] = []
_adjusted_sessions: list[SparkSession] = []
_writers_lock = threading.Lock()


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Results do not depend on them."""
    builder = SparkSession.builder.appName("plumbledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily let each task write to two partition directories without sorting its rows.

    The sort would spill full rows to disk. An existing session limit on concurrent writers is
    left unchanged. A write planned without the sort fails if the setting is removed, so it is
    unset only when the last overlapping context exits.
    """
    with _writers_lock:
        if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
            spark.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
            _adjusted_sessions.append(spark)
        _active_writers.append(spark)
    try:
        yield
    finally:
        with _writers_lock:
            _active_writers.remove(spark)
            while _adjusted_sessions and not _active_writers:
                _adjusted_sessions.pop().conf.unset(_OPEN_FILES_SETTING)
