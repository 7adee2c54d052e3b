"""Strict numeric parsing, rounding and aggregation helpers for reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or scientific notation only. Spark's cast also accepts '1d', 'NaN' and 'Infinity'.
PLAIN_NUMBER_PATTERN = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so missing values have a single representation."""
    return F.nanvl(value, F.lit(None).cast("double"))


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.nullif(F.nullif(nan_to_null(value), F.lit(math.inf)), F.lit(-math.inf))


def plain_number(text: Column | str) -> Column:
    """Parse decimal or scientific notation as a finite double; return null for anything else."""
    return finite(
        F.when(
            _to_column(text).rlike(PLAIN_NUMBER_PATTERN),
            _to_column(text).try_cast("double"),
        )
    )


def quantity(text: Column | str) -> Column:
    """Parse a number that may use commas as thousands separators."""
    return plain_number(F.replace(text, F.lit(",")))


def round_half_even(value: Column, decimals: int = 0) -> Column:
    """Round a double half to even by scaling, as spreadsheets and array libraries do."""
    return (
        F.rint(value * 10.0**decimals) / 10.0 ** decimals if decimals else F.rint(value)
    )


def total(value: Column | str, data_type: str = "decimal(38,4)") -> Column:
    """Sum the non-null values as `data_type`, returning 0 if there are none."""
    return F.coalesce(F.sum(_to_column(value).cast(data_type)), F.lit(0)).cast(
        data_type
    )


def deviation_pct(value: Column | str, baseline: Column | str) -> Column:
    """Return the signed percentage deviation from `baseline`, or null if the baseline is 0."""
    ratio = F.try_divide(
        _to_column(value).cast("double"), _to_column(baseline).cast("double")
    )
    return (ratio - 1) * 100


def count_unordered_pairs(group_size: Column | str) -> Column:
    """Return the number of unordered pairs in a group of the given size."""
    return F.shiftright(_to_column(group_size) * (_to_column(group_size) - 1), 1)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
