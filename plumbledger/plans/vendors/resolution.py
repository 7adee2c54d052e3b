"""Jobs that resolve registry records to companies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.errors import require_checks
from plumbledger.operators.entities import (
    RECORD_PREFIX,
    EntityResolution,
    normalize_records,
    resolve_entities,
    review_queue,
)
from plumbledger.operators.frames import combine_summaries
from plumbledger.operators.joins import require_unique
from plumbledger.operators.keys import count_ids
from plumbledger.session import run_concurrently
from plumbledger.sources.releases import Release
from plumbledger.sources.tables import read_table, read_tables

VENDOR_RECORDS = "vendor_records"
ENTITY_IDS = f"{VENDOR_RECORDS}.entity_ids"
REVIEW_QUEUE = "review_queue"


def vendor_name_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return each record's normalized name key and whether it is blank."""
    normalized = normalize_records(read_table(spark, source, "vendor_registry"))
    return normalized.select(
        "record_id", "norm_key", (F.col("norm_key") == "").alias("is_blank")
    )


def stage_vendor_records(
    release: Release, registry: DataFrame, resolution: EntityResolution
) -> None:
    """Write the resolved records and validate that each appears exactly once with an entity ID."""
    records = release.write(VENDOR_RECORDS, resolution.records)
    release.write(ENTITY_IDS, resolution.entities.select("cluster_key", "entity_id"))
    metrics = combine_summaries(
        registry.agg(F.count("*").alias("registered")),
        count_ids(records, "record_id"),
        records.agg(
            F.count("entity_id").alias("resolved"),
            F.count_if("brn_inferred").alias("inferred"),
            F.count_if(F.col("norm_key") == "").alias("blank"),
        ),
    ).first()
    release.note(
        records=metrics.rows,
        numbers_inferred=metrics.inferred,
        blank_name_keys=metrics.blank,
    )
    require_checks(
        "vendor resolution",
        {
            "row count preserved": metrics.rows == metrics.registered,
            "record_id unique": metrics.surplus == 0,
            "every record has an entity": metrics.resolved == metrics.rows,
        },
    )


def publish_resolution(release: Release, registry: DataFrame) -> None:
    """Publish the resolved vendor records and the near-match review queue."""
    resolution = resolve_entities(registry)
    run_concurrently(
        release.spark,
        lambda: stage_vendor_records(release, registry, resolution),
        lambda: release.write(REVIEW_QUEUE, review_queue(resolution.entities)),
    )
    release.publish()


def vendor_resolve(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the resolved vendor records and the review queue, and return the records."""
    release = Release(spark, output)
    publish_resolution(release, read_table(spark, source, "vendor_registry"))
    return release.read(VENDOR_RECORDS).drop("vendor_name_raw", "business_no")


def vendor_entity_dimension(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per entity with its first record's name and its record and spelling counts."""
    resolution = resolve_entities(read_table(spark, source, "vendor_registry"))
    require_unique(resolution.entities, "entity_id")
    spelling_counts = resolution.clustered.groupBy("cluster_key").agg(
        F.count_distinct("vendor_name_raw").alias("spellings")
    )
    return resolution.entities.join(spelling_counts, "cluster_key").select(
        "entity_id",
        "cluster_key",
        "first_record_id",
        "vendor_name",
        "norm_key",
        "records",
        "spellings",
    )


def vendor_resolve_blank_safe(spark: SparkSession, source: str) -> DataFrame:
    """Resolve records without matching on blank normalized names."""
    resolution = resolve_entities(
        read_table(spark, source, "vendor_registry"), isolate_blank=True
    )
    is_isolated = F.col("cluster_key").startswith(RECORD_PREFIX).alias("isolated")
    return resolution.records.select(
        "record_id", "cluster_key", "entity_id", is_isolated
    )


def vendor_alias_resolve(spark: SparkSession, source: str) -> DataFrame:
    """Resolve records, treating Latin-script and former names as aliases of the official name."""
    resolution = resolve_entities(
        *read_tables(spark, source, "vendor_registry", "vendor_aliases")
    )
    return resolution.records.select(
        "record_id", "family_key", "cluster_key", "brn_inferred", "entity_id"
    )
