"""Secondary indexes for looking up a stored table's rows by a non-partition column."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from plumbledger.operators.sieve import split_by_bloom_filter
from plumbledger.operators.skew import is_broadcastable, lookup
from plumbledger.sources.releases import Release, by_id_range, by_value

# Above this many values, a lookup hits so many partitions that a full scan is cheaper.
MAX_INDEX_LOOKUP_VALUES = 50_000


@dataclass(frozen=True)
class IndexedTable:
    """A table partitioned by its integer `key`, with a secondary index on each of `columns`.

    Indexes are built lazily once the table spans multiple partitions, and are append-only:
    a stale entry causes an extra read but does not affect results.
    """

    name: str
    key: str
    columns: tuple[str, ...]

    def near(self, release: Release, df: DataFrame) -> DataFrame:
        """Read all stored rows from the partitions that cover the keys in `df`."""
        release.partition(by_id_range(self.key), self.name)
        return release.read(self.name, like=df, touching=df)

    def matching(self, release: Release, values: DataFrame) -> DataFrame:
        """Return stored rows matching `values`, a DataFrame of one indexed column (null-safe)."""
        [column] = values.columns
        values = values.distinct()

        def filter_by_values(df: DataFrame) -> DataFrame:
            df = (
                df
                if is_broadcastable(values)
                else split_by_bloom_filter(df, values, column).possible
            )
            return lookup(
                df, values, column, "left_semi", row_id=self.key, match_nulls=True
            )

        release.partition(by_id_range(self.key), self.name)
        if (
            not release.is_partitioned(self.name)
            or values.count() > MAX_INDEX_LOOKUP_VALUES
        ):
            return filter_by_values(release.read(self.name))
        index = self._index(column)
        if index not in release:
            release.write(index, release.read(self.name).select(column, self.key))
        release.partition(by_value(column), index)
        keys = filter_by_values(release.read(index, touching=values))
        return filter_by_values(release.read(self.name, touching=keys))

    def upsert(self, release: Release, df: DataFrame) -> DataFrame:
        """Upsert `df` by key and return the written rows, read back from storage."""
        return self._indexed(release, release.upsert(self.name, df, [self.key]))

    def append(self, release: Release, df: DataFrame) -> DataFrame:
        """Append rows with previously unused keys and return them, read back from storage."""
        return self._indexed(release, release.append(self.name, df))

    def _indexed(self, release: Release, written: DataFrame) -> DataFrame:
        for column in self.columns:
            if self._index(column) in release:
                release.append(self._index(column), written.select(column, self.key))
        return written

    def _index(self, column: str) -> str:
        return f"{self.name}.by_{column}"
