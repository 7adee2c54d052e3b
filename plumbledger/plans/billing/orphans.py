"""Propose a company for orphan contracts, whose vendor is missing from the vendor master."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.operators.entities import resolve_entities
from plumbledger.operators.skew import lookup
from plumbledger.sources.releases import publish_table
from plumbledger.sources.tables import read_tables
from plumbledger.sources.workspace import materialize

PROPOSALS = "orphan_vendor_proposals"

_COUNT_COLUMNS = ["evidence_entries", "candidates", "top_entries"]


def orphan_vendor_proposals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Infer each unmatched contract's company from its costs and publish it for manual review.

    The evidence is the registry records that cost entries were booked against. It is aggregated
    by vendor id, or by contract when the vendor id is null. A company is proposed only if it
    accounts for more than half of the evidence. Contracts are not modified.
    """
    contracts, history, registry = read_tables(
        spark, source, "contracts", "vendor_history", "vendor_registry"
    )
    entries, bookings = read_tables(spark, source, "cost_entries", "cost_bookings")
    known_vendors = history.select("vendor_id").distinct()
    account_key = F.struct(
        "vendor_id", F.when(F.isnull("vendor_id"), F.col("contract_id"))
    )
    orphans = lookup(
        contracts, known_vendors, "vendor_id", "left_anti", row_id="contract_id"
    )
    orphans = materialize(orphans.withColumn("account", account_key), "orphans")

    accounts = orphans.select("contract_id", "account")
    costs = lookup(entries, accounts, "contract_id", "inner", row_id="entry_id")
    booking_counts = materialize(
        costs.join(bookings, "entry_id").groupBy("account", "record_id").count()
    )
    resolution = resolve_entities(registry)
    record_entities = resolution.records.select("record_id", "entity_id")
    evidence_counts = (
        lookup(booking_counts, record_entities, "record_id", "inner", row_id="account")
        .groupBy("account", "entity_id")
        .agg(F.sum("count").alias("entries"))
        .groupBy("account")
        .agg(
            F.sum("entries"),
            F.count("*"),
            F.max("entries"),
            F.max_by("entity_id", "entries"),
        )
        .toDF("account", *_COUNT_COLUMNS, "leader")
        .withColumn(
            "entity_id", F.expr("if(2 * top_entries > evidence_entries, leader, NULL)")
        )
    )
    entity_names = resolution.entities.select("entity_id", "vendor_name")
    with_names = lookup(
        materialize(evidence_counts, "tallies"),
        entity_names,
        "entity_id",
        row_id="account",
    )
    status = (
        F.when(F.col("candidates") == 0, "no_evidence")
        .when(F.col("candidates") == 1, "unanimous")
        .when(F.col("entity_id").isNotNull(), "majority")
        .otherwise("disputed")
    )
    proposals = lookup(orphans, with_names, "account", row_id="contract_id").fillna(
        0, _COUNT_COLUMNS
    )
    contract_cols = ["contract_id", "vendor_id", "contract_amount"]
    proposals = proposals.select(
        *contract_cols, *_COUNT_COLUMNS, status.alias("status"), *entity_names.columns
    )
    return publish_table(proposals, output, PROPOSALS)
