"""Evaluate vendor matching strategies against manually verified ground-truth labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbledger.functions.numbers import count_unordered_pairs
from plumbledger.functions.text import null_to_empty, strip
from plumbledger.operators.entities import (
    cluster_records,
    attach_pair_details,
    find_near_matches,
    resolve_entities,
)
from plumbledger.operators.fuzzy import fuzzy_clusters
from plumbledger.operators.joins import require_one_to_one
from plumbledger.operators.pair_scores import compute_pairwise_metrics
from plumbledger.operators.sieve import split_by_bloom_filter
from plumbledger.operators.skew import lookup
from plumbledger.session import run_concurrently
from plumbledger.sources.tables import read_table, read_tables
from plumbledger.sources.workspace import materialize

LABEL_COLUMN = "entity_id_true"
SWEPT_THRESHOLDS_PCT = (78, 80, 85, 90, 95)
MAX_EXAMPLE_NAMES = 5


def entity_labels(records: DataFrame, labels: DataFrame) -> DataFrame:
    """Materialize (`entity_id`, `label`) using the label of each entity's first labelled record."""
    labelled = records.join(labels.dropna(), "record_id")
    first_labels = labelled.groupBy("entity_id").agg(
        F.min_by(LABEL_COLUMN, "record_id").alias("label")
    )
    return materialize(first_labels, "entity_labels")


def vendor_registry_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row profile of registry spellings, business numbers and resolved entities."""
    registry, labels = read_tables(spark, source, "vendor_registry", "vendor_labels")
    require_one_to_one(registry, labels, "record_id")
    raw_name = F.col("vendor_name_raw")
    company_count = F.count_distinct(LABEL_COLUMN)
    labelled_spelling_count = F.count_distinct(
        F.when(F.col(LABEL_COLUMN).isNotNull(), raw_name)
    )
    return (
        cluster_records(registry)
        .join(labels, "record_id", "left")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct(raw_name).alias("spellings"),
            F.count("business_no").alias("numbered_records"),
            F.count_if("brn_inferred").alias("inferred_records"),
            F.count_if(F.col("norm_key") == "").alias("blank_key_records"),
            F.count_distinct("cluster_key").alias("entities"),
            company_count.alias("labelled_companies"),
            F.try_divide(labelled_spelling_count, company_count).alias(
                "spellings_per_company"
            ),
        )
    )


def vendor_strategy_scoreboard(spark: SparkSession, source: str) -> DataFrame:
    """Compute pairwise precision and recall for exact, lowercase, fuzzy and deterministic matching."""
    registry, labels = read_tables(spark, source, "vendor_registry", "vendor_labels")
    clustered, name_clusters, _ = run_concurrently(
        spark,
        lambda: cluster_records(registry),
        lambda: _build_fuzzy_name_clusters(registry),
        lambda: require_one_to_one(registry, labels, "record_id"),
    )
    name_match_keys = {
        "exact": F.col("text"),
        "lower_strip": F.lower(strip("text")),
        "fuzzy": F.col("cluster_id"),
    }
    records = clustered.selectExpr(
        "record_id", "vendor_name_raw AS text", "cluster_key AS deterministic"
    )
    labelled = lookup(
        records.join(labels.dropna(), "record_id"),
        name_clusters.select("text", "cluster_id"),
        "text",
        row_id="record_id",
        keys_from=records,
    )
    groups_by_strategy = {
        "exact": name_clusters,
        "lower_strip": name_clusters.select(name_match_keys["lower_strip"]).distinct(),
        "fuzzy": name_clusters.filter(F.col("id") == F.col("cluster_id")),
        "deterministic": records.select("deterministic").distinct(),
    }
    return compute_pairwise_metrics(
        labelled.withColumns(name_match_keys),
        list(groups_by_strategy),
        LABEL_COLUMN,
        groups_by_strategy,
    )


def vendor_false_merges(spark: SparkSession, source: str) -> DataFrame:
    """Report entities that merge multiple ground-truth companies, with the likely cause."""
    registry, labels = read_tables(spark, source, "vendor_registry", "vendor_labels")
    resolution = resolve_entities(registry)
    has_number = F.col("business_no").isNotNull()
    companies = (
        resolution.clustered.join(labels.dropna(), "record_id")
        .groupBy("cluster_key", LABEL_COLUMN)
        .agg(
            F.count("*").alias("size"),
            F.bool_or(has_number).alias("by_number"),
            F.bool_or(~has_number & (F.col("norm_key") == "")).alias("by_blank_key"),
        )
    )
    cause = (
        F.when(F.count_if("by_number") > 1, "shared_number")
        .when(F.bool_or("by_blank_key"), "blank_key")
        .otherwise("same_name")
    )
    cluster_metrics = companies.groupBy("cluster_key").agg(
        F.sum("size").alias("labelled_records"),
        F.count("*").alias("companies"),
        (
            count_unordered_pairs(F.sum("size")) - F.sum(count_unordered_pairs("size"))
        ).alias("false_pairs"),
        cause.alias("cause"),
    )
    return (
        cluster_metrics.filter(F.col("companies") > 1)
        .join(resolution.entities, "cluster_key")
        .select("entity_id", *cluster_metrics.columns)
    )


def vendor_split_companies(spark: SparkSession, source: str) -> DataFrame:
    """Count spellings and false negative pairs caused by entity splits for each labelled company."""
    registry, labels = read_tables(spark, source, "vendor_registry", "vendor_labels")
    labelled = cluster_records(registry).join(labels.dropna(), "record_id")
    name_counts = labelled.groupBy(LABEL_COLUMN).agg(
        F.count("*").alias("records"),
        F.count_distinct("vendor_name_raw").alias("spellings"),
        F.count_distinct("norm_key").alias("name_keys"),
    )
    label_cluster_counts = labelled.groupBy(LABEL_COLUMN, "cluster_key").agg(
        F.count("*").alias("size"), F.count("business_no").alias("numbered")
    )
    true_pairs = count_unordered_pairs(F.sum("size"))
    split_metrics = label_cluster_counts.groupBy(LABEL_COLUMN).agg(
        F.count("*").alias("entities"),
        true_pairs.alias("true_pairs"),
        (true_pairs - F.sum(count_unordered_pairs("size"))).alias("lost_pairs"),
        (F.sum("numbered") > 0).alias("has_number"),
    )
    return name_counts.join(split_metrics, LABEL_COLUMN)


def review_threshold_sweep(spark: SparkSession, source: str) -> DataFrame:
    """Report review queue size and precision at increasing similarity thresholds."""
    registry, labels = read_tables(spark, source, "vendor_registry", "vendor_labels")
    resolution = resolve_entities(registry)
    pairs, ground_truth = run_concurrently(
        spark,
        lambda: find_near_matches(resolution.entities, min(SWEPT_THRESHOLDS_PCT) / 100),
        lambda: entity_labels(resolution.records, labels),
    )
    is_true_match = F.col("label_a") == F.col("label_b")

    def count_pairs_at_threshold(threshold_pct: int) -> Column:
        meets_threshold = F.col("score") >= threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count_if(meets_threshold).alias("pairs"),
            F.count_if(meets_threshold & is_true_match).alias("same_pairs"),
            F.count_if(meets_threshold & ~is_true_match).alias("different_pairs"),
        )

    labelled_pair_count = F.col("same_pairs") + F.col("different_pairs")
    return (
        attach_pair_details(pairs, ground_truth)
        .agg(
            F.array(*map(count_pairs_at_threshold, SWEPT_THRESHOLDS_PCT)).alias("sweep")
        )
        .select(F.inline("sweep"))
        .withColumn("hit_rate", F.try_divide("same_pairs", labelled_pair_count))
    )


def fuzzy_name_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster records transitively by raw name similarity (the rejected auto-merge strategy)."""
    registry = read_table(spark, source, "vendor_registry")
    name_clusters = _build_fuzzy_name_clusters(registry)
    cluster_sizes = name_clusters.groupBy("cluster_id").agg(
        F.sum("records").alias("cluster_records")
    )
    return lookup(
        _with_fuzzy_cluster(registry, name_clusters),
        cluster_sizes,
        "cluster_id",
        row_id="record_id",
    )


def fuzzy_contaminated_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Report fuzzy clusters that span multiple ground-truth companies, with example names."""
    registry, labels = read_tables(spark, source, "vendor_registry", "vendor_labels")
    name_clusters = _build_fuzzy_name_clusters(registry)
    # `name_clusters` already has record counts, so only labelled records need to be joined.
    # A record with multiple label rows is counted once per label row.
    is_duplicate = (
        F.row_number().over(Window.partitionBy("record_id").orderBy(LABEL_COLUMN)) > 1
    )
    contaminated = materialize(
        _with_fuzzy_cluster(
            split_by_bloom_filter(registry, labels, "record_id").possible, name_clusters
        )
        .join(labels.withColumn("is_repeat", is_duplicate), "record_id")
        .groupBy("cluster_id")
        .agg(
            F.count_if("is_repeat").alias("repeats"),
            F.count(LABEL_COLUMN).alias("labelled_records"),
            F.count_distinct(LABEL_COLUMN).alias("companies"),
        )
        .filter(F.col("companies") > 1),
        "contaminated",
    )
    candidate_names = split_by_bloom_filter(
        name_clusters, contaminated, "cluster_id"
    ).possible
    # Spark applies the rank limit before the shuffle, so even a large cluster shuffles few names.
    name_rank = F.row_number().over(Window.partitionBy("cluster_id").orderBy("id"))
    sorted_names = F.sort_array(F.collect_list(F.struct("id", "text")))
    examples = (
        candidate_names.withColumn("place", name_rank)
        .filter(F.col("place") <= MAX_EXAMPLE_NAMES)
        .groupBy("cluster_id")
        .agg(sorted_names["text"].alias("example_names"))
    )
    cluster_sizes = candidate_names.groupBy("cluster_id").agg(
        F.sum("records").alias("size")
    )
    record_count = (F.col("size") + F.col("repeats")).alias("records")
    return (
        contaminated.join(cluster_sizes, "cluster_id")
        .join(examples, "cluster_id")
        .select(
            "cluster_id", record_count, "labelled_records", "companies", "example_names"
        )
    )


def _build_fuzzy_name_clusters(registry: DataFrame) -> DataFrame:
    return materialize(
        fuzzy_clusters(registry, "record_id", "vendor_name_raw"), "fuzzy_names"
    )


def _with_fuzzy_cluster(registry: DataFrame, name_clusters: DataFrame) -> DataFrame:
    records = registry.select(
        "record_id", null_to_empty("vendor_name_raw").alias("text")
    )
    cluster_lookup = name_clusters.select("text", "cluster_id")
    return lookup(records, cluster_lookup, "text", row_id="record_id").drop("text")
