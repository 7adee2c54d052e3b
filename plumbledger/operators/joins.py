"""Joins with integrity checks that verify no fact rows were duplicated or dropped."""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType

from plumbledger.errors import JoinIntegrityError
from plumbledger.functions.numbers import nan_to_null, total
from plumbledger.operators.frames import observe_metrics
from plumbledger.operators.keys import one_to_one_audit, find_duplicate_keys
from plumbledger.operators.skew import lookup
from plumbledger.sources.workspace import materialize


class Totals(NamedTuple):
    """The row count and measure total that a lookup join must preserve."""

    rows: int
    amount: Decimal | float


class DuplicateKeyError(JoinIntegrityError):
    """Raised when a key is not unique; `repeated` is the number of duplicated key values."""

    def __init__(self, key: str, repeated: int) -> None:
        super().__init__(f"key '{key}' is not unique: {repeated:,} values repeat")
        self.repeated = repeated


class GuardedJoin(NamedTuple):
    """The joined rows, with the totals measured before and after the join."""

    rows: DataFrame
    before: Totals
    after: Totals


def compute_totals(df: DataFrame, measure: str) -> Totals:
    """Return the row count and the sum of `measure`, which is exact unless it is floating-point."""
    return Totals(*df.agg(F.count("*"), _sum_measure(df, measure)).first())


def require_unique(df: DataFrame, key: str) -> None:
    """Raise if `key` has duplicate values. Multiple nulls count as duplicates."""
    duplicate_count = find_duplicate_keys(df, key).count()
    if duplicate_count:
        raise DuplicateKeyError(key, duplicate_count)


def require_one_to_one(left: DataFrame, right: DataFrame, key: str) -> None:
    """Raise unless `key` is unique on both sides."""
    audit = one_to_one_audit(left, right, key).first()
    if not audit.accepted:
        raise DuplicateKeyError(key, audit.left_repeated + audit.right_repeated)


def require_totals_preserved(
    before: Totals, after: Totals, measure: str, tolerance: float = 0
) -> None:
    """Raise with both values if the row count changed or the total differs beyond `tolerance`."""
    errors = []
    if after.rows != before.rows:
        errors.append(f"row count went from {before.rows:,} to {after.rows:,}")
    if abs(after.amount - before.amount) > tolerance:
        errors.append(
            f"total of '{measure}' went from {before.amount:,} to {after.amount:,}"
        )
    if errors:
        raise JoinIntegrityError("; ".join(errors))


def attach(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    flag: str = "unmatched",
    *,
    row_id: str | None = None,
    keys_from: DataFrame | None = None,
    is_small: bool = False,
) -> DataFrame:
    """Left-join `dimension` with null-safe equality and set `flag` on unmatched fact rows.

    A dimension row whose attributes are all null still counts as a match. Dimension columns that
    collide with fact columns get the suffix `_dimension`. Other options are passed to `lookup`.
    """
    if flag in facts.columns + dimension.columns:
        raise ValueError(f"there is a column '{flag}' already; choose another flag")
    renames = {
        c: f"{c}_dimension"
        for c in dimension.columns
        if c != key and c in facts.columns
    }
    marked_dimension = dimension.withColumnsRenamed(renames).withColumn(
        "_found", F.lit(True)
    )
    joined_df = lookup(
        facts,
        marked_dimension,
        key,
        match_nulls=True,
        row_id=row_id,
        keys_from=keys_from,
        is_small=is_small,
    )
    return joined_df.withColumn(flag, F.col("_found").isNull()).drop("_found")


def guarded_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    measure: str,
    *,
    tolerance: float = 0,
    flag: str = "unmatched",
    store: Callable[[DataFrame], DataFrame] = materialize,
    row_id: str | None = None,
    keys_from: DataFrame | None = None,
) -> GuardedJoin:
    """Join a dimension with `attach`, raising `JoinIntegrityError` if the totals change.

    A dimension with duplicate keys is rejected before the join. `store` writes the joined rows
    and reads them back, so the rows that were validated are the rows returned.
    Floating-point sums depend on the order of addition and need a `tolerance`.
    """
    require_unique(dimension, key)
    observed_df, get_metrics = observe_metrics(
        facts, amount=_sum_measure(facts, measure)
    )
    keys_from = keys_from or facts
    joined_df = store(
        attach(observed_df, dimension, key, flag, row_id=row_id, keys_from=keys_from)
    )
    after = compute_totals(joined_df, measure)
    before = Totals(**get_metrics(after.rows))
    require_totals_preserved(before, after, measure, tolerance)
    return GuardedJoin(joined_df, before, after)


def one_to_one_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join on `key` after validating that it is unique on both sides."""
    require_one_to_one(left, right, key)
    return left.join(right, key)


def _sum_measure(df: DataFrame, measure: str) -> Column:
    data_type = df.schema[measure].dataType
    if isinstance(data_type, DecimalType | IntegralType):
        return total(measure, f"decimal(38,{getattr(data_type, 'scale', 0)})")
    return total(nan_to_null(measure), "double")
