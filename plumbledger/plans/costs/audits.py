"""Read-only data quality audits for cost entries that parse successfully but need review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumbledger.functions.money import (
    CURRENCY_MARKERS,
    DISPLAY_STYLES,
    MONEY,
    currency_of,
    decimal_comma_text,
    parse_money,
    format_money,
    display_price_total,
)
from plumbledger.functions.numbers import total
from plumbledger.operators.coercion import (
    coerce_entries,
    filter_parsed_amounts,
    with_amount,
    with_line_total,
)
from plumbledger.sources.tables import read_table

# A billed amount this close to the line total differs only by rounding to whole units.
ROUNDING_TOLERANCE = 0.5


def cost_row_accounting(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile row counts per contract, including quantities and prices silently cast to null."""
    typed_df = with_line_total(with_amount(read_table(spark, source, "cost_entries")))
    is_clean = F.col("amount").isNotNull()
    return typed_df.groupBy("contract_id").agg(
        F.count("*").alias("rows_in"),
        F.count_if(is_clean).alias("clean_rows"),
        F.count_if(~is_clean).alias("quarantined_rows"),
        F.count_if(F.col("amount") < 0).alias("credit_rows"),
        F.count_if(is_clean & F.col("qty").isNull()).alias("null_qty_rows"),
        F.count_if(is_clean & F.col("unit_price").isNull()).alias("null_price_rows"),
        total("amount").alias("amount_total"),
    )


def line_total_mismatches(spark: SparkSession, source: str) -> DataFrame:
    """Find entries whose billed amount differs from unit price times quantity.

    `cause` shows whether display rounding explains the difference. Absolute values are compared
    because a credit has a negative amount but a positive quantity.
    """
    clean_df = coerce_entries(read_table(spark, source, "cost_entries")).clean
    billed_amount = F.abs(F.col("amount").cast("double"))
    matches_display_total = billed_amount == F.abs(
        display_price_total(F.col("unit_price"), F.col("qty"))
    )
    return clean_df.select(
        "entry_id",
        "contract_id",
        "amount",
        "line_total",
        (billed_amount - F.abs("line_total")).alias("difference"),
        F.when(matches_display_total, "screen_rounding")
        .otherwise("unexplained")
        .alias("cause"),
    ).filter(F.abs("difference") > ROUNDING_TOLERANCE)


def currency_mix_by_contract(spark: SparkSession, source: str) -> DataFrame:
    """Sum amounts by contract and currency marker.

    `mixed` flags contracts with multiple currencies, for which a single total is meaningless.
    """
    parsed_df = filter_parsed_amounts(
        with_amount(read_table(spark, source, "cost_entries"))
    )
    totals = parsed_df.groupBy(
        "contract_id", currency_of("amount_raw").alias("currency")
    ).agg(F.count("*").alias("entries"), total("amount").alias("amount_total"))
    currency = F.col("currency")
    currency_count = (
        F.when(currency == "several", 2)
        .when(currency.isin(*CURRENCY_MARKERS), 1)
        .otherwise(0)
    )
    # After aggregation, each contract has at most one row per currency marker type.
    return totals.withColumn(
        "mixed", F.sum(currency_count).over(Window.partitionBy("contract_id")) > 1
    )


def amount_locale_suspects(spark: SparkSession, source: str) -> DataFrame:
    """Find amounts that appear to use a decimal comma, with parsed and likely intended values."""
    normalized_text = decimal_comma_text("amount_raw")
    # Cheap prefilter that excludes most rows: a comma before three digits is a thousands separator.
    has_non_grouping_comma = F.col("amount_raw").rlike(",(?![0-9]{3})")
    return (
        read_table(spark, source, "cost_entries")
        .filter(F.when(has_non_grouping_comma, normalized_text.isNotNull()))
        .select(
            "entry_id",
            "amount_raw",
            parse_money("amount_raw").alias("parsed_amount"),
            normalized_text.try_cast(MONEY).alias("comma_amount"),
        )
    )


def cost_double_postings(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate line items posted on the same day under different IDs, ignoring formatting."""
    clean_df = coerce_entries(read_table(spark, source, "cost_entries")).clean
    key_columns = ["contract_id", "qty", "unit_price", "amount"]
    duplicate_count = (F.col("entries") - 1).cast("decimal(17,0)")
    return (
        clean_df.dropna(subset=key_columns)
        .groupBy(*key_columns, F.to_date("posted_at").alias("posted_date"))
        .agg(
            F.min("entry_id").alias("first_entry_id"),
            F.max("entry_id").alias("last_entry_id"),
            F.count("*").alias("entries"),
        )
        .filter(F.col("entries") > 1)
        .select(
            "first_entry_id",
            "last_entry_id",
            "contract_id",
            "posted_date",
            "amount",
            "entries",
            (F.col("amount") * duplicate_count).alias("excess_amount"),
        )
    )


def money_display_render(spark: SparkSession, source: str) -> DataFrame:
    """Format each contract's net cost in every spreadsheet style.

    Each formatted string parses back to the same net amount.
    """
    parsed_df = filter_parsed_amounts(
        with_amount(read_table(spark, source, "cost_entries"))
    )
    net_costs = (
        parsed_df.dropna(subset=["contract_id"])
        .groupBy("contract_id")
        .agg(F.bround(total("amount")).cast("decimal(38,0)").alias("net_amount"))
    )
    format_exprs = [
        format_money(F.col("net_amount"), style) for style in range(len(DISPLAY_STYLES))
    ]
    formatted_df = net_costs.select(
        "*", F.posexplode(F.array(*format_exprs)).alias("style_no", "display_text")
    )
    return formatted_df.select("contract_id", "style_no", "net_amount", "display_text")
