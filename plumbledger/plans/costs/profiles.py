"""Profile the amount column and measure the impact of naive casting and rounding."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbledger.functions.dates import month_start
from plumbledger.functions.money import format_skeleton, display_price_total
from plumbledger.functions.numbers import plain_number, total
from plumbledger.functions.text import parse_boolean
from plumbledger.operators.coercion import with_amount, with_line_total
from plumbledger.operators.frames import summary_table, with_column_no_inline
from plumbledger.operators.sketches import group_quantiles
from plumbledger.sources.tables import read_table, read_tables
from plumbledger.sources.workspace import materialize

log = logging.getLogger(__name__)

FORMATS_SHOWN = 6
PROFILED_PERCENTILES = (1, 25, 50, 75, 99)


def amount_format_top(spark: SparkSession, source: str) -> DataFrame:
    """Return the six most common amount formats, with digits and separators removed."""
    entries = read_table(spark, source, "cost_entries")
    return _rank_top_formats(
        entries.groupBy(format_skeleton("amount_raw").alias("skeleton")).count()
    )


def cost_coercion_profile(spark: SparkSession, source: str) -> DataFrame:
    """Measure the rows and amounts lost to a naive cast, and the error from rounding prices first.

    The most common formats, which explain the loss, are counted in the same pass and logged.
    """
    typed_df = with_line_total(with_amount(read_table(spark, source, "cost_entries")))
    naive_amount = F.col("naive")
    amount = F.col("amount")
    format_stats = materialize(
        with_column_no_inline(typed_df, "naive", plain_number("amount_raw"))
        .groupBy(format_skeleton("amount_raw").alias("skeleton"))
        .agg(
            F.count("*").alias("entries"),
            F.count_if(naive_amount.isNull()).alias("naive_null"),
            F.count_if(amount.isNull()).alias("unparseable"),
            F.count_if(naive_amount.isNull() & amount.isNotNull()).alias("destroyed"),
            F.count_if(naive_amount.isNotNull() & amount.isNull()).alias("naive_only"),
            total(naive_amount, "double").alias("naive_total"),
            total(amount).alias("repaired_total"),
            *_rounding_totals(),
        ),
        "amount_formats",
    )
    top_formats = _rank_top_formats(
        format_stats.select("skeleton", F.col("entries").alias("count"))
    )
    log.info("commonest amount formats: %s", dict(top_formats.drop("place").collect()))

    totals = format_stats.agg(
        *(total(name, dtype).alias(name) for name, dtype in format_stats.dtypes[1:])
    )
    recovered = F.col("repaired_total").cast("double") - F.col("naive_total")
    return totals.select(
        *totals.columns[:7], recovered.alias("recovered"), *totals.columns[7:]
    )


def cost_parse_accuracy(spark: SparkSession, source: str) -> DataFrame:
    """Evaluate repaired and naively cast amounts against manually audited invoices.

    The ground truth total includes only amounts that an auditor could recover from the export.
    Logs whether the repaired total matches it and whether it is closer than the naive total.
    """
    entries, audits = read_tables(spark, source, "cost_entries", "cost_audits")
    audited_df = with_amount(
        entries.join(audits.dropna(subset=["amount_true"]), "entry_id")
    )
    is_recoverable = parse_boolean("recoverable").eqNullSafe(True)
    true_amount = F.col("amount_true")
    true_total = total(F.when(is_recoverable, true_amount), "decimal(32,0)")

    def build_metrics(strategy: str, amount: Column, sum_type: str) -> Column:
        deviation = (total(amount, sum_type) - true_total).cast("double")
        return F.struct(
            F.lit(strategy).alias("strategy"),
            F.count("*").alias("audited"),
            F.count_if(~is_recoverable).alias("unrecoverable"),
            F.count(amount).alias("parsed"),
            F.count_if(is_recoverable & amount.isNull()).alias("destroyed"),
            F.count_if(is_recoverable & (amount != true_amount)).alias("misread"),
            total(amount, sum_type).cast("double").alias("total"),
            true_total.cast("decimal(38,0)").alias("true_total"),
            deviation.alias("deviation"),
            (F.try_divide(deviation, true_total) * 100).alias("deviation_pct"),
        )

    strategy_metrics = F.array(
        build_metrics("naive", F.col("naive"), "double"),
        build_metrics("repaired", F.col("amount"), "decimal(36,4)"),
    )
    metrics_df = with_column_no_inline(
        audited_df, "naive", plain_number("amount_raw")
    ).agg(strategy_metrics.alias("both"))
    metrics_df = metrics_df.select(F.inline("both"))
    naive_metrics, repaired_metrics = metrics_df.collect()
    log.info(
        "the repaired total equals the true total: %s; it is closer than the naive total: %s",
        repaired_metrics.deviation == 0,
        abs(repaired_metrics.deviation) < abs(naive_metrics.deviation),
    )
    return summary_table(
        spark, [naive_metrics, repaired_metrics], metrics_df.schema.toDDL()
    )


def rounding_gap_by_contract(spark: SparkSession, source: str) -> DataFrame:
    """Compare totals from displayed prices with line totals rounded only once, per contract."""
    typed_df = with_line_total(read_table(spark, source, "cost_entries"))
    display_total = display_price_total(F.col("unit_price"), F.col("qty"))
    return (
        typed_df.dropna(subset=["qty", "unit_price"])
        .groupBy("contract_id")
        .agg(
            F.count("*").alias("entries"),
            F.count_if(display_total != F.col("line_total")).alias("differing_entries"),
            *_rounding_totals(),
        )
    )


def approx_amount_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly amount percentiles to expose drift caused by unit or currency changes."""
    parsed_df = with_amount(read_table(spark, source, "cost_entries"))
    entries_with_month = parsed_df.withColumn("posted_month", month_start("posted_at"))
    quantiles = group_quantiles(
        entries_with_month, "posted_month", "amount", PROFILED_PERCENTILES
    )
    return quantiles.withColumnRenamed("size", "entries")


def _rank_top_formats(format_counts: DataFrame) -> DataFrame:
    sort_key = F.struct((-F.col("count")).alias("rank"), "skeleton", "count")
    top_formats = format_counts.orderBy(sort_key).limit(FORMATS_SHOWN)
    sorted_formats = top_formats.agg(
        F.sort_array(F.collect_list(sort_key)).alias("formats")
    )
    return sorted_formats.select(F.posexplode("formats")).select(
        (F.col("pos") + 1).alias("place"),
        "col.skeleton",
        F.col("col.count").alias("entries"),
    )


def _rounding_totals() -> list[Column]:
    line_total = F.col("line_total")
    display_total = display_price_total(F.col("unit_price"), F.col("qty"))
    return [
        total(line_total, "double").alias("database_total"),
        total(display_total, "double").alias("screen_total"),
        total(display_total - line_total, "double").alias("rounding_gap"),
    ]
