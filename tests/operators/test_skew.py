import pytest
from pyspark.sql import functions as F

from plumbledger.operators.frames import summary_table
from plumbledger.operators.keys import count_ids
from plumbledger.operators.ordinals import with_row_number
from plumbledger.operators.skew import lookup
from tests.support.compare import assert_same_rows


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def make_skewed_df(spark, num_rows: int):
    """Build a DataFrame where half of the rows have key 7 and a quarter have a null key."""
    key = F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 4 == 1, F.col("id") % 1000)
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, no_broadcast, how):
    df = make_skewed_df(spark, 3000)
    lookup_df = spark.range(500).selectExpr("int(id) AS key", "id * 2 AS value")
    joined_df = lookup(df, lookup_df, "key", how)
    assert_same_rows(
        joined_df.collect(),
        df.join(lookup_df, "key", how).select(*joined_df.columns).collect(),
    )


def test_duplicate_rows_without_id_are_spread_across_partitions(
    spark, no_broadcast, fixed_partitions
):
    df = spark.range(0, 80_000, numPartitions=200).selectExpr(
        "7L AS key", "1.5 AS amount"
    )
    joined_df = lookup(
        df, spark.range(1000).selectExpr("id AS key", "id * 2 AS value"), "key"
    )
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*") / 80_000, F.sum("value")
    )
    assert max(row[1] for row in partition_stats_df.collect()) < 0.2


def test_hot_and_null_keys_are_spread_across_partitions(
    spark, no_broadcast, fixed_partitions
):
    lookup_df = spark.range(1000).selectExpr("id AS key", "id * 2 AS value")
    joined_df = lookup(make_skewed_df(spark, 80_000), lookup_df, "key", row_id="id")
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*") / 80_000, F.sum("value")
    )
    assert max(row[1] for row in partition_stats_df.collect()) < 0.16


def test_rows_are_numbered_across_partitions(spark, fixed_partitions):
    df = spark.range(5000).selectExpr("id", "if(id % 2 = 0, 0, id % 7) AS score")
    numbered_rows = with_row_number(
        df, [F.desc("score"), "id"], "place", start=10
    ).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.score, row.id))
    assert [row.place for row in sorted_rows] == list(range(10, 5010))


def test_counts_all_duplicate_ids(spark):
    ids = [0, 63, 64, -1, -64, -65, 2**63 - 1, -(2**63), None]
    assert count_ids(summary_table(spark, zip(ids), "id bigint"), "id").first() == (
        9,
        0,
    )
    assert count_ids(summary_table(spark, zip(ids * 3), "id bigint"), "id").first() == (
        27,
        18,
    )
