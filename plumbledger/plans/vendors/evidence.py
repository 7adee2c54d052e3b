"""Read-only data quality reports on the business numbers and aliases used in entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.functions.numbers import total
from plumbledger.operators.components import label_components
from plumbledger.operators.entities import (
    find_alias_components,
    choose_business_numbers,
    normalize_records,
)
from plumbledger.sources.tables import read_table, read_tables
from plumbledger.sources.workspace import materialize


def business_no_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report name keys with multiple business numbers, the one chosen and the inferred row count."""
    normalized = normalize_records(read_table(spark, source, "vendor_registry"))
    number_counts = normalized.groupBy("norm_key", "business_no").agg(
        F.count("*").alias("votes")
    )
    # Group numbers by frequency. More than one number in the top group means a tie.
    frequency_groups = number_counts.groupBy("norm_key", "votes").agg(
        F.count("business_no").alias("numbers"),
        F.min("business_no").alias("smallest"),
        F.count_if(F.col("business_no").isNull()).alias("unnumbered"),
    )
    top_group = F.max(
        F.when(F.col("numbers") > 0, F.struct("votes", "numbers", "smallest"))
    )
    return (
        frequency_groups.groupBy("norm_key")
        .agg(
            F.sum("numbers").alias("distinct_numbers"),
            F.sum(F.col("numbers") * F.col("votes")).alias("numbered_records"),
            top_group["smallest"].alias("chosen_no"),
            top_group["votes"].alias("chosen_records"),
            (top_group["numbers"] > 1).alias("tied"),
            total(F.col("unnumbered") * F.col("votes"), "bigint").alias(
                "inferred_records"
            ),
        )
        .filter(F.col("distinct_numbers") > 1)
    )


def business_no_spellings(spark: SparkSession, source: str) -> DataFrame:
    """Report business numbers with multiple formats, each of which resolves to a separate entity."""
    format_counts = (
        read_table(spark, source, "vendor_registry").groupBy("business_no").count()
    )
    digits = F.regexp_replace("business_no", "[^0-9]", "")
    return (
        format_counts.filter(digits != "")
        .groupBy(digits.alias("digits"))
        .agg(
            F.count("*").alias("spellings"),
            F.sum("count").alias("records"),
            F.min_by("business_no", F.struct(-F.col("count"), "business_no")).alias(
                "usual_no"
            ),
            (F.sum("count") - F.max("count")).alias("stray_records"),
        )
        .filter(F.col("spellings") > 1)
    )


def vendor_alias_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Report alias components whose names map to different business numbers.

    A single incorrect alias row can assign records without a business number to the wrong company.
    """
    registry, aliases = read_tables(spark, source, "vendor_registry", "vendor_aliases")
    chosen_numbers = materialize(
        choose_business_numbers(normalize_records(registry)), "chosen_numbers"
    )
    return (
        label_components(
            chosen_numbers, "norm_key", find_alias_components(aliases), "family_key"
        )
        .groupBy("family_key")
        .agg(
            F.count("*").alias("numbered_keys"),
            F.count_distinct("chosen_no").alias("distinct_numbers"),
            F.min("chosen_no").alias("smallest_no"),
            F.max("chosen_no").alias("greatest_no"),
        )
        .filter(F.col("distinct_numbers") > 1)
    )
