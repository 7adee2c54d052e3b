"""Current snapshots, SCD Type 2 validity periods and as-of joins over effective-dated history.

Each attribute resolves independently to its latest non-null value, so a null in a newer revision
does not overwrite an older value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumbledger.operators.frames import union_by_name
from plumbledger.operators.skew import lookup
from plumbledger.sources.workspace import materialize


def latest_non_null(attribute: str, effective: str, tie_break: str | None) -> Column:
    """Aggregate to a struct of the attribute's latest non-null `value` and its ordering fields.

    An undated revision counts as the latest. Ties on date are broken by the greater `tie_break`,
    then the greater value, so the result is independent of row order. Results from separate
    batches of revisions can be merged with `max`.
    """
    versioned_value = F.struct(
        F.col(effective).isNull().alias("undated"),
        F.col(effective).alias("effective"),
        (F.col(tie_break) if tie_break else F.lit(0)).alias("tie_break"),
        F.col(attribute).alias("value"),
    )
    return F.max(F.when(F.col(attribute).isNotNull(), versioned_value))


def build_current_dimension(
    history: DataFrame, key: str, effective: str, tie_break: str | None = None
) -> DataFrame:
    """Return one row per non-null `key` with the latest value of each column except `tie_break`."""
    attributes = [name for name in history.columns if name not in (key, tie_break)]
    return (
        history.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            *(
                latest_non_null(name, effective, tie_break)["value"].alias(name)
                for name in attributes
            )
        )
    )


def build_validity_periods(
    history: DataFrame, key: str, effective: str, tie_break: str
) -> DataFrame:
    """Build contiguous periods per key, from `valid_from` (inclusive) to `valid_to` (exclusive)."""
    attributes = [
        name for name in history.columns if name not in (key, effective, tie_break)
    ]
    dated_df = history.dropna(subset=[key, effective])
    valid_to = F.lead(effective).over(Window.partitionBy(key).orderBy(effective))
    return _forward_fill_attributes(
        dated_df, key, effective, tie_break, attributes
    ).select(
        key,
        F.col(effective).alias("valid_from"),
        valid_to.alias("valid_to"),
        *attributes,
        valid_to.isNull().alias("is_current"),
    )


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    date_col: str,
    effective: str,
    tie_break: str,
    row_id: str | None = None,
) -> DataFrame:
    """Join each fact to the attributes in effect on its date, without a range join.

    Adds `key_known` (the key exists in the history) and `in_effect` (a revision had taken effect
    by that date). Fact dates are unioned into each key's timeline as empty revisions and
    forward-filled, then joined back to the facts on key and date.
    """
    attributes = [
        name for name in history.columns if name not in (key, effective, tie_break)
    ]
    is_dated = F.col(effective).isNotNull()
    revisions = history.withColumns(
        {
            **{name: F.when(is_dated, F.col(name)) for name in attributes},
            "in_effect": is_dated,
        }
    )
    timeline = union_by_name(
        [revisions, facts.select(key, F.col(date_col).alias(effective))]
    )
    filled_df = _forward_fill_attributes(
        timeline.dropna(subset=[key]),
        key,
        effective,
        tie_break,
        [*attributes, "in_effect"],
    )
    snapshots = filled_df.withColumn(
        "key_known", F.count("in_effect").over(Window.partitionBy(key)) > 0
    ).withColumnRenamed(effective, date_col)
    snapshots = materialize(snapshots, "as_of")
    joined_df = lookup(
        facts, snapshots, [key, date_col], row_id=row_id, match_nulls=True
    )
    return joined_df.fillna(False, ["key_known", "in_effect"])


def _forward_fill_attributes(
    history: DataFrame,
    key: str,
    effective: str,
    tie_break: str,
    attributes: Sequence[str],
) -> DataFrame:
    """Forward-fill attributes per key. One row per key and date keeps the window size bounded."""
    window = (
        Window.partitionBy(key)
        .orderBy(effective)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        history.groupBy(key, effective)
        .agg(
            *(
                latest_non_null(name, effective, tie_break)["value"].alias(name)
                for name in attributes
            )
        )
        .withColumns(
            {name: F.last(name, ignorenulls=True).over(window) for name in attributes}
        )
    )
