"""Atomic, versioned publishing of multiple tables.

An output location contains immutable data directories and numbered manifests::

    <location>/<table>/<unique name>/part-*.parquet
    <location>/_manifests/0000000007.json

Readers see only the data listed in the latest manifest. A job writes and validates its data, then
commits by creating the next manifest, so a failed or interrupted job does not affect readers and
is safe to rerun. Existing data at the location is never overwritten or deleted.

A table named `<table>.<part>` holds merge state for `<table>`. It is hidden from table listings
and dropped when `<table>` is replaced.
"""

from __future__ import annotations

import json
import logging
import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumbledger.operators.frames import union_by_name
from plumbledger.operators.sieve import BloomSplit, split_by_bloom_filter
from plumbledger.operators.skew import is_broadcastable, lookup
from plumbledger.session import unsorted_writes
from plumbledger.sources import filesystem
from plumbledger.sources.csv_files import read_csv, write_csv
from plumbledger.sources.workspace import new_scratch_path

log = logging.getLogger(__name__)

# Compact a table once it has this many change sets and they are larger than its base data.
CHANGE_SETS_BEFORE_REWRITE = 8

# Above this many directories, compact the smaller half into one so reads scale to years of batches.
MAX_FOLDERS = 32

COMPRESSION = "zstd"

PARTITION_BYTES = 128 << 20
MAX_PARTITIONS = 1 << 16

# Sequential ids are assigned to partitions in contiguous ranges of this size.
IDS_PER_RUN = 1 << 16


def by_id_range(column: str) -> str:
    """Return a `Release.partition` expression that partitions by contiguous id ranges."""
    return f"`{column}` div {IDS_PER_RUN}"


def by_value(column: str) -> str:
    """Return a `Release.partition` expression that hash-partitions by `column`."""
    return f"xxhash64(`{column}`)"


@dataclass(frozen=True)
class _TableMetadata:
    schema: dict
    file_format: str
    folders: list[str]
    key: list[str] = field(default_factory=list)
    change_sets: list[str] = field(default_factory=list)
    change_bytes: int = 0
    upserts: int = 0
    partition_by: str = "0"
    partitions: int = 1

    @property
    def partition(self) -> Column:
        return F.expr(f"pmod(coalesce({self.partition_by}, 0), {self.partitions})")

    @property
    def change_schema(self) -> StructType:
        return (
            StructType.fromJson(self.schema)
            .add("_kept", "boolean")
            .add("_order", "integer")
        )


class Release:
    """A snapshot of the tables at one location, plus this instance's unpublished changes.

    Opens the given version, or the latest published one by default. Without a location, tables are
    written to a scratch directory that is deleted when the application exits. Each location
    supports one writer at a time: publishing from a stale version fails.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        version: int | None = None,
    ) -> None:
        self.spark = spark
        self.location = str(location or new_scratch_path(spark, "release"))
        self.version = self._newest_version() if version is None else version
        manifest = {"tables": {}, "report": {}}
        if self.version:
            manifest = json.loads(
                filesystem.read_text(spark, self._manifest(self.version))
            )
        self.report: dict[str, Any] = manifest["report"]
        self._lasting: set[str] = set(manifest.get("lasting", self.report))
        self._noted: set[str] = set()
        self._published = {
            name: _TableMetadata(**table) for name, table in manifest["tables"].items()
        }
        self._tables = dict(self._published)
        self._before_upsert: dict[str, _TableMetadata] = {}

    def __iter__(self) -> Iterator[str]:
        """Iterate over the sorted table names, excluding state tables."""
        return iter(sorted(name for name in list(self._tables) if "." not in name))

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(
        self,
        name: str,
        like: DataFrame | None = None,
        touching: DataFrame | None = None,
    ) -> DataFrame:
        """Read a table, or return an empty DataFrame with the schema of `like` if it is missing.

        If `touching` is given, prune the scan to the partitions that its rows map to.
        """
        if name not in self._tables:
            if like is None:
                raise FileNotFoundError(f"{self.location} has no table '{name}'")
            return like.filter(F.lit(False))
        table = self._tables[name]
        schema = StructType.fromJson(table.schema)
        if table.file_format == "csv":
            return read_csv(
                self.spark, f"{self.location}/{table.folders[0]}", schema
            ).fillna("")
        if touching is not None and table.partitions > 1:
            table = self._touched(table, touching)
        if table.change_sets:
            return self._with_changes(table)
        return self._scan(schema, *table.folders)

    def read_matching(self, name: str, keys_df: DataFrame, *key: str) -> DataFrame:
        """Read a superset of the rows whose `key` is in `keys_df`, in one partition-pruned scan."""
        table = self._touched(self._tables[name], keys_df)
        return self._standing(
            table, split_by_bloom_filter(self._history(table), keys_df, *key).possible
        )

    def read_sifted(self, name: str, keys_df: DataFrame, *key: str) -> BloomSplit:
        """Split the full table with a Bloom filter on its upsert `key`, using one scan per side.

        All changed rows count as possible matches, so the other side has no changes to merge.
        """
        table = self._tables[name]
        all_keys_df = keys_df.select(*key).union(self._changes(table).select(*key))
        candidates_df, unchanged_df = split_by_bloom_filter(
            self._history(table), all_keys_df, *key
        )
        return BloomSplit(
            self._standing(table, candidates_df), unchanged_df.drop("_kept", "_order")
        )

    def read_around_upsert(self, name: str, touching: DataFrame) -> DataFrame:
        """Read the rows before and after this instance's last upsert, at the cost of one `read`.

        `stood` flags rows that were current before the upsert, and `stands` flags rows that are
        current now. If the upsert triggered a table rewrite, no row has both flags set, and both
        the old and new files are read.
        """
        table = self._touched(self._tables[name], touching)
        if not table.upserts:
            before_df = self._with_changes(
                self._touched(self._before_upsert[name], touching)
            )
            after_df = self._with_changes(table)
            return _with_change_flags(before_df, True, False).union(
                _with_change_flags(after_df, False, True)
            )
        seq = F.coalesce("_order", F.lit(0))
        is_earlier = seq < table.upserts
        max_seqs = {"_then": F.max(F.when(is_earlier, seq)), "_now": F.max(seq)}
        df = self._with_key_figures(table, max_seqs).filter("_kept IS NOT FALSE")
        was_current = is_earlier & (seq >= F.zeroifnull("_then"))
        is_current = seq >= F.zeroifnull("_now")
        return _with_change_flags(
            df.filter(was_current | is_current), was_current, is_current
        ).drop("_kept", "_order", *max_seqs)

    def write(
        self, name: str, rows: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Replace the table with `rows`, stored as 'parquet' or 'csv', and read it back."""
        table = _TableMetadata(rows.schema.jsonValue(), file_format, [])
        folder = self._store(name, rows, table)
        self.drop(name)
        self._tables[name] = replace(table, folders=[folder])
        return self.read(name)

    def split(
        self,
        rows: DataFrame | Sequence[DataFrame],
        condition: Column,
        if_true: Mapping[str, Sequence[str]],
        if_false: Mapping[str, Sequence[str]],
    ) -> None:
        """Split `rows` on `condition` and replace multiple tables in a single pass.

        `if_true` and `if_false` map table names to the columns they select from that side.
        If `rows` is a sequence of DataFrames, they are written sequentially.
        """
        dfs = [rows] if isinstance(rows, DataFrame) else rows
        with filesystem.temporary_folder(self.spark, self.location) as staging:
            for df in dfs:
                flagged_df = df.withColumn("_side", condition.eqNullSafe(True))
                with unsorted_writes(flagged_df.sparkSession):
                    flagged_df.write.parquet(staging, "append", "_side", COMPRESSION)
            for side, tables in (("_side=true", if_true), ("_side=false", if_false)):
                folders = []
                if filesystem.exists(self.spark, f"{staging}/{side}"):
                    folders.append(folder := f"{next(iter(tables))}/{uuid.uuid4().hex}")
                    filesystem.rename(
                        self.spark, f"{staging}/{side}", f"{self.location}/{folder}"
                    )
                for name, columns in tables.items():
                    self.drop(name)
                    schema = dfs[0].select(*columns).schema.jsonValue()
                    self._tables[name] = _TableMetadata(schema, "parquet", folders)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append `rows` and read back only those rows. Their keys must never have been used."""
        if name not in self._tables:
            return self.write(name, rows)
        table = self._tables[name]
        if table.file_format != "parquet":
            raise ValueError(f"{name} is not a Parquet table")
        folder = self._store(name, rows, table)
        folders = self._consolidated(name, rows.schema, [*table.folders, folder])
        self._tables[name] = replace(table, folders=folders)
        return self._scan(rows.schema, folder)

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        key: list[str],
        delete: DataFrame | None = None,
    ) -> DataFrame:
        """Delete the keys in `delete`, then upsert `rows` on their unique `key`.

        Only the changes are written, so cost scales with the batch rather than the table. The key
        must include the table's partitioning columns. Reads back and returns only the upserted rows.
        """
        if name not in self._tables:
            return self.write(name, rows)
        self._before_upsert[name] = table = self._tables[name]
        changes_df = rows.withColumn("_kept", F.lit(True))
        if delete is not None:
            tombstones_df = delete.select(*key, F.lit(False).alias("_kept"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        sequenced_df = changes_df.withColumn("_order", F.lit(table.upserts + 1))
        folder = self._store(name, sequenced_df, table)
        self._tables[name] = table = replace(
            table,
            key=key,
            change_sets=self._consolidated(
                name, sequenced_df.schema, [*table.change_sets, folder]
            ),
            change_bytes=table.change_bytes + self._size(folder),
            upserts=table.upserts + 1,
        )
        threshold_reached = table.upserts >= CHANGE_SETS_BEFORE_REWRITE
        if threshold_reached and table.change_bytes > sum(
            map(self._size, table.folders)
        ):
            self._rewrite(name, table)
        return self._scan(changes_df.schema, folder).filter("_kept").drop("_kept")

    def partition(self, partition_by: str, *names: str) -> None:
        """Partition the tables by an integer expression, targeting `PARTITION_BYTES` per partition.

        A table is rewritten only when it has doubled in size, so the amortized cost of calling
        this before every merge is proportional to the data that the merges write.
        """
        for name in filter(self.__contains__, names):
            table = self._tables[name]
            target_partitions = min(self.size(name) / PARTITION_BYTES, MAX_PARTITIONS)
            if target_partitions > 2 * table.partitions:
                self._rewrite(
                    name,
                    replace(
                        table,
                        partition_by=partition_by,
                        partitions=math.ceil(target_partitions),
                    ),
                )

    def size(self, name: str) -> int:
        """Return the table's size in bytes, including its change sets."""
        table = self._tables[name]
        return sum(map(self._size, table.folders)) + table.change_bytes

    def is_partitioned(self, name: str) -> bool:
        """Return whether `partition` has split the table into multiple partitions."""
        return self._tables[name].partitions > 1

    def drop(self, name: str) -> None:
        """Drop a table and its state from the next version. Earlier versions are unaffected."""
        for table_name in _select_table_with_state(name, self._tables):
            del self._tables[table_name]

    def withdraw(self, *names: str) -> None:
        """Roll back unpublished changes to the given tables."""
        for name in names:
            self.drop(name)
            self._tables.update(_select_table_with_state(name, self._published))

    def note(self, **metrics: Any) -> None:
        """Log run metrics and record them in the report of the next published version."""
        log.info("%s", ", ".join(f"{name}={value}" for name, value in metrics.items()))
        self.report.update(metrics)
        self._noted.update(metrics)

    def remember(self, **metrics: Any) -> None:
        """Like `note`, but also carry the metrics forward to the reports of later versions."""
        self.note(**metrics)
        self._lasting.update(metrics)

    def publish(self) -> None:
        """Atomically commit all pending changes as a new version."""
        tables = {name: asdict(table) for name, table in self._tables.items()}
        self.report = {
            k: v for k, v in self.report.items() if k in self._noted | self._lasting
        }
        content = {
            "tables": tables,
            "report": self.report,
            "lasting": sorted(self._lasting),
        }
        manifest = json.dumps(content, default=str, indent=1)
        filesystem.create_text_file(
            self.spark, self._manifest(self.version + 1), manifest
        )
        self.version += 1
        self._published = dict(self._tables)
        log.info("published version %d at %s", self.version, self.location)

    def _manifest(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:010d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by galloping search. Versions have no gaps, so no listing is needed."""
        latest, stride = 0, 1
        while stride:
            if filesystem.exists(self.spark, self._manifest(latest + stride)):
                latest, stride = latest + stride, stride * 2
            else:
                stride //= 2
        return latest

    def _store(self, name: str, rows: DataFrame, table: _TableMetadata) -> str:
        folder = f"{name}/{uuid.uuid4().hex}"
        path = f"{self.location}/{folder}"
        if table.file_format == "csv":
            write_csv(rows, path)
        elif table.file_format != "parquet":
            raise ValueError(f"unknown file format {table.file_format!r}")
        elif table.partitions > 1:
            partitioned_df = rows.withColumn("_part", table.partition).hint(
                "rebalance", "_part"
            )
            with unsorted_writes(partitioned_df.sparkSession):
                partitioned_df.write.parquet(
                    path, partitionBy="_part", compression=COMPRESSION
                )
        else:
            rows.write.parquet(path, compression=COMPRESSION)
        return folder

    def _rewrite(self, name: str, table: _TableMetadata) -> None:
        folders = [self._store(name, self.read(name), table)]
        compacted = replace(table, change_sets=[], change_bytes=0, upserts=0)
        self._tables[name] = replace(compacted, folders=folders)

    def _consolidated(
        self, name: str, schema: StructType, folders: list[str]
    ) -> list[str]:
        if len(folders) <= MAX_FOLDERS:
            return folders
        by_size = sorted(folders, key=self._size)
        midpoint = len(folders) // 2
        smaller_half_df = self._scan(schema, *by_size[:midpoint])
        return [
            *by_size[midpoint:],
            self._store(name, smaller_half_df, self._tables[name]),
        ]

    def _touched(self, table: _TableMetadata, rows: DataFrame) -> _TableMetadata:
        if table.partitions == 1:
            return table
        partitions = {
            f"_part={part}"
            for (part,) in rows.select(table.partition).distinct().collect()
        }
        folders, change_sets = (
            self._subfolders(f, partitions) for f in (table.folders, table.change_sets)
        )
        return replace(table, folders=folders, change_sets=change_sets)

    def _subfolders(self, folders: list[str], partitions: set[str]) -> list[str]:
        return [
            f"{folder}/{child}"
            for folder in folders
            for child in partitions
            & filesystem.list_directory(self.spark, f"{self.location}/{folder}")
        ]

    def _scan(self, schema: StructType, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.location}/{folder}" for folder in folders))

    def _size(self, folder: str) -> int:
        return filesystem.size(self.spark, f"{self.location}/{folder}")

    def _history(self, table: _TableMetadata) -> DataFrame:
        return self._scan(table.change_schema, *table.folders, *table.change_sets)

    def _changes(self, table: _TableMetadata) -> DataFrame:
        return self._scan(table.change_schema, *table.change_sets)

    def _with_changes(self, table: _TableMetadata) -> DataFrame:
        candidates_df, unchanged_df = self._by_change(
            table, self._changes(table).select(*table.key, "_order")
        )
        return self._standing(table, candidates_df).union(
            unchanged_df.drop("_kept", "_order")
        )

    def _with_key_figures(
        self, table: _TableMetadata, aggs: Mapping[str, Column]
    ) -> DataFrame:
        """Return `_history` with per-key change aggregates, which may be null for unchanged keys."""
        agg_exprs = (agg.alias(name) for name, agg in aggs.items())
        summary_df = self._changes(table).groupBy(*table.key).agg(*agg_exprs)
        if is_broadcastable(summary_df):
            return lookup(self._history(table), summary_df, table.key, match_nulls=True)
        candidates_df, unchanged_df = self._by_change(table, summary_df)
        window = Window.partitionBy(*table.key)
        return union_by_name(
            [
                candidates_df.withColumns(
                    {name: agg.over(window) for name, agg in aggs.items()}
                ),
                unchanged_df,
            ]
        )

    def _by_change(self, table: _TableMetadata, changes_df: DataFrame) -> BloomSplit:
        """Split `_history` into rows to merge with `changes_df` and rows that can skip the merge."""
        history_df = self._history(table)
        if (
            table.change_sets
            and not is_broadcastable(changes_df)
            and self._is_mostly_unchanged(table)
        ):
            return split_by_bloom_filter(history_df, self._changes(table), *table.key)
        return BloomSplit(history_df, history_df.filter(F.lit(False)))

    def _standing(self, table: _TableMetadata, rows: DataFrame) -> DataFrame:
        """Filter `rows` from `_history` to those not superseded or deleted by a later change set."""
        if not table.change_sets:
            return rows.drop("_kept", "_order")
        changes_df = self._changes(table).select(*table.key, "_order")
        is_later = changes_df["_order"] > F.coalesce(rows["_order"], F.lit(0))
        supersedes = [
            *(changes_df[name].eqNullSafe(rows[name]) for name in table.key),
            is_later,
        ]
        latest_df = rows.join(changes_df, supersedes, "left_anti")
        return latest_df.filter("_kept IS NOT FALSE").drop("_kept", "_order")

    def _is_mostly_unchanged(self, table: _TableMetadata) -> bool:
        return sum(map(self._size, table.change_sets)) < sum(
            map(self._size, table.folders)
        )


def _with_change_flags(
    rows: DataFrame, was_current: Column | bool, is_current: Column | bool
) -> DataFrame:
    return rows.withColumns({"stood": F.lit(was_current), "stands": F.lit(is_current)})


def _select_table_with_state(
    name: str, tables: dict[str, _TableMetadata]
) -> dict[str, _TableMetadata]:
    return {
        n: table for n, table in list(tables.items()) if f"{n}.".startswith(f"{name}.")
    }


def publish_table(
    rows: DataFrame,
    location: str | None,
    name: str,
    file_format: str = "parquet",
    **metrics: Any,
) -> DataFrame:
    """Publish a single table, record `metrics` in the report, and read the table back."""
    release = Release(rows.sparkSession, location)
    written_df = release.write(name, rows, file_format)
    if metrics:
        release.note(**metrics)
    release.publish()
    return written_df
