"""Merge cost entries and corrections, moving rows between the clean and quarantine tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.operators.coercion import (
    CLEAN_COLUMNS,
    quarantined,
    filter_parsed_amounts,
    get_latest_corrections,
    with_amount,
    with_line_total,
)
from plumbledger.operators.frames import union_by_name, union_with_source, summary_table
from plumbledger.operators.joins import require_unique
from plumbledger.operators.keys import count_ids
from plumbledger.operators.skew import lookup
from plumbledger.plans.costs.cleaning import (
    CLEAN,
    LINE_COLUMNS,
    QUARANTINE,
    QUARANTINED_LINES,
    publish_costs,
    require_typed_costs,
)
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release, by_id_range
from plumbledger.sources.schemas import SCHEMAS
from plumbledger.sources.workspace import materialize

UNKNOWN_CORRECTIONS = "unknown_corrections"

# The current correction for each corrected entry, and whether its original amount was parseable.
APPLIED_CORRECTIONS = f"{CLEAN}.corrections"

_TABLES = (
    CLEAN,
    QUARANTINE,
    QUARANTINED_LINES,
    APPLIED_CORRECTIONS,
    UNKNOWN_CORRECTIONS,
)
_CORRECTION_COLUMNS = SCHEMAS["cost_corrections"].names


def read_stored_entries(release: Release) -> DataFrame:
    """Read all clean and quarantined entries.

    Adds `held_in` (the current table), `correction_id`, and `moved` (whether it changed tables).
    """
    applied = _read_applied_corrections(release).select(
        "entry_id", "correction_id", "started_clean"
    )
    has_moved = F.col("started_clean").eqNullSafe(F.col("held_in") != "clean")
    rejected = release.read(QUARANTINE).join(
        release.read(QUARANTINED_LINES), "entry_id"
    )
    clean, uncorrected = release.read_sifted(CLEAN, applied, "entry_id")
    candidates = union_with_source("held_in", {"clean": clean, "quarantine": rejected})
    passthrough = uncorrected.withColumn("held_in", F.lit("clean"))
    all_entries = union_by_name(
        [candidates.join(applied, "entry_id", "left"), passthrough]
    )
    return all_entries.withColumn("moved", has_moved).drop("started_clean")


def merge_entries(release: Release, delivery: DataFrame) -> None:
    """Upsert entries by id, applying any corrections that arrived before them."""
    require_unique(delivery, "entry_id")
    if CLEAN not in release:
        publish_costs(release, delivery)
        return
    _init_tables(release)
    parsed = with_line_total(with_amount(delivery)).select(
        *LINE_COLUMNS,
        F.col("amount_raw").alias("own_text"),
        F.col("amount").isNotNull().alias("started_clean"),
    )
    corrected = parsed.join(
        get_latest_corrections(_read_received_corrections(release, delivery)),
        "entry_id",
        "left",
    )
    amount_raw = F.when(F.isnull("correction_id"), F.col("own_text")).otherwise(
        F.col("amount_raw")
    )
    _apply_corrections(
        release,
        corrected.withColumn("amount_raw", amount_raw),
        _empty_corrections(release),
    )


def merge_corrections(release: Release, delivery: DataFrame) -> None:
    """Overwrite each entry's raw amount with its latest correction, whether parseable or not.

    Corrections that match no clean or quarantined entry are stored until the entry arrives.
    """
    _init_tables(release)
    entry_ids = delivery.select("entry_id").distinct()
    prior_corrections = _read_received_corrections(release, delivery).join(
        entry_ids, "entry_id", "left_semi"
    )
    lines_by_table = {
        name: release.read_matching(name, delivery, "entry_id")
        for name in (CLEAN, QUARANTINED_LINES)
    }
    initial_status = _read_applied_corrections(release, delivery).select(
        "entry_id", "started_clean"
    )
    corrected = (
        union_with_source("table", lines_by_table)
        .join(
            get_latest_corrections(delivery.unionByName(prior_corrections)), "entry_id"
        )
        .join(initial_status, "entry_id", "left")
        .withColumn(
            "started_clean", F.coalesce("started_clean", F.col("table") == CLEAN)
        )
    )
    _apply_corrections(release, corrected, delivery)


def _init_tables(release: Release) -> None:
    require_typed_costs(release)
    release.partition(by_id_range("entry_id"), *_TABLES)


def _apply_corrections(
    release: Release, entries: DataFrame, corrections: DataFrame
) -> None:
    """Reparse `amount_raw`, upsert the entries and any unmatched `corrections`, and publish."""
    entries = materialize(with_amount(entries), "corrected")
    ids = entries.select("entry_id")
    clean = filter_parsed_amounts(entries)
    rejected = entries.filter(F.isnull("amount"))
    applied = entries.dropna(subset=["correction_id"]).select(
        *_CORRECTION_COLUMNS, "started_clean"
    )
    unmatched = lookup(
        corrections.distinct(),
        ids,
        "entry_id",
        "left_anti",
        row_id="correction_id",
        keys_from=corrections,
    )
    resolved = _read_unknown_corrections(release, entries).join(
        ids, "entry_id", "left_semi"
    )
    upsert = partial(release.upsert, key=["entry_id"])
    run_concurrently(
        release.spark,
        partial(upsert, CLEAN, clean.select(*CLEAN_COLUMNS), delete=rejected),
        partial(upsert, QUARANTINE, quarantined(rejected), delete=clean),
        partial(
            upsert, QUARANTINED_LINES, rejected.select(*LINE_COLUMNS), delete=clean
        ),
        partial(upsert, APPLIED_CORRECTIONS, applied),
        lambda: release.upsert(
            UNKNOWN_CORRECTIONS, unmatched, _CORRECTION_COLUMNS[:2], resolved
        ),
    )
    current, affected = _count_entries(release, ids)
    stored_once = (
        current.surplus == 0 and current.written == affected.rows - affected.surplus
    )
    require_checks(
        "the corrected costs", {"every entry in exactly one table": stored_once}
    )
    release.note(entries_rewritten=affected.surplus)
    release.publish()


def _count_entries(release: Release, merged_ids: DataFrame) -> tuple[Row, Row]:
    """Count the ids present after the upsert, and the merged or removed ids that need a new row."""
    ids = union_by_name(
        [
            _read_stored_ids(release, merged_ids),
            merged_ids.withColumn("stands", F.lit(False)),
        ]
    )
    counts = count_ids(ids, "entry_id", "stands", written=F.count_if(~F.col("stood")))
    counts_by_status = {row.stands: row for row in counts.collect()}
    zero_counts = Row(rows=0, surplus=0, written=0)
    return counts_by_status.get(True, zero_counts), counts_by_status.get(
        False, zero_counts
    )


def _read_stored_ids(release: Release, keys: DataFrame) -> DataFrame:
    tables = (release.read_around_upsert(name, keys) for name in (CLEAN, QUARANTINE))
    return union_by_name(tables).select("entry_id", "stood", "stands")


def _empty_corrections(release: Release) -> DataFrame:
    return summary_table(release.spark, [], SCHEMAS["cost_corrections"].toDDL())


def _read_applied_corrections(
    release: Release, keys: DataFrame | None = None
) -> DataFrame:
    empty_df = _empty_corrections(release).withColumn("started_clean", F.lit(True))
    return release.read(APPLIED_CORRECTIONS, empty_df, keys)


def _read_unknown_corrections(release: Release, keys: DataFrame) -> DataFrame:
    return release.read(UNKNOWN_CORRECTIONS, _empty_corrections(release), keys)


def _read_received_corrections(release: Release, keys: DataFrame) -> DataFrame:
    applied = _read_applied_corrections(release, keys).drop("started_clean")
    return _read_unknown_corrections(release, keys).unionByName(applied)
