"""Streaming jobs that clean the cost feed and monitor its data quality."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbledger.functions.numbers import total
from plumbledger.operators.coercion import filter_parsed_amounts, with_amount
from plumbledger.operators.frames import union_by_name
from plumbledger.operators.skew import lookup
from plumbledger.plans.costs.cleaning import stage_costs
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release, by_id_range
from plumbledger.streaming.feeds import Feed

DAILY_QUALITY = "daily_quality"
TURNAROUND = "quarantine_turnaround"
READABLE_CORRECTIONS = "readable_corrections"

# A correction resolves a quarantined entry only if made within 30 days after the posting.
CORRECTION_WINDOW_SECONDS = 30 * 24 * 60 * 60


def clean_costs(feed: Feed) -> StreamingQuery:
    """Append each incoming entry to the clean or quarantine table, validating every batch."""
    stage_batch = partial(stage_costs, append=True)
    return feed.start(feed.read("cost_entries"), stage_batch, store_batch=False)


def monitor_daily_quality(feed: Feed) -> StreamingQuery:
    """Maintain the entry count, quarantine count and rate, and total amount per posting date."""
    quarantined_count = F.count_if(F.col("amount").isNull())
    daily_df = (
        with_amount(feed.read("cost_entries"))
        .groupBy(F.to_date("posted_at").alias("posted_date"))
        .agg(
            F.count("*").alias("entries"),
            quarantined_count.alias("quarantined"),
            (quarantined_count / F.count("*")).alias("quarantine_rate"),
            total("amount").alias("amount_total"),
        )
    )

    def upsert_daily_quality(release: Release, updates_df: DataFrame) -> None:
        release.upsert(DAILY_QUALITY, updates_df, ["posted_date"])

    return feed.start(daily_df, upsert_daily_quality, "update")


def track_quarantine_turnaround(feed: Feed) -> StreamingQuery:
    """Match quarantined entries to their earliest parseable correction, in any arrival order.

    An entry is published immediately as unresolved and updated when a correction arrives. A
    stream-stream outer join would delay it until the watermark passed and would drop late rows.
    """
    quarantined_df = with_amount(feed.read("cost_entries")).filter(
        F.col("amount").isNull()
    )
    corrections_df = filter_parsed_amounts(
        with_amount(feed.read("cost_corrections"))
    ).drop("amount_raw")
    return feed.start(
        union_by_name([quarantined_df.select("entry_id", "posted_at"), corrections_df]),
        _match_corrections,
    )


def _match_corrections(release: Release, batch: DataFrame) -> None:
    is_entry = F.col("correction_id").isNull()
    entries_df = batch.filter(is_entry).select("entry_id", "posted_at")
    new_corrections_df = batch.filter(~is_entry).drop("posted_at").distinct()
    release.partition(by_id_range("entry_id"), READABLE_CORRECTIONS, TURNAROUND)
    corrections_df = release.read(
        READABLE_CORRECTIONS, new_corrections_df, touching=batch
    ).unionByName(new_corrections_df)
    if TURNAROUND in release:
        existing_df = release.read(TURNAROUND, touching=batch).select(
            *entries_df.columns
        )
        affected_df = existing_df.join(
            new_corrections_df.select("entry_id").distinct(), "entry_id", "left_semi"
        )
        entries_df = entries_df.unionByName(affected_df)

    wait_seconds = (F.col("corrected_at") - F.col("posted_at")).cast("decimal(24,6)")
    correction = F.struct(
        "correction_id", "amount", wait_seconds.cast("bigint").alias("wait_seconds")
    )
    earliest_df = (
        lookup(corrections_df, entries_df, "entry_id", "inner", row_id="correction_id")
        .filter(wait_seconds.between(0, CORRECTION_WINDOW_SECONDS))
        .groupBy("entry_id")
        .agg(
            F.min_by(correction, F.struct("corrected_at", "correction_id")).alias(
                "answer"
            )
        )
    )
    turnaround_df = entries_df.join(earliest_df, "entry_id", "left").select(
        *entries_df.columns, "answer.*"
    )
    run_concurrently(
        release.spark,
        lambda: release.upsert(TURNAROUND, turnaround_df, ["entry_id"]),
        lambda: release.append(READABLE_CORRECTIONS, new_corrections_df),
    )
