import pytest
from pyspark.sql import functions as F

from plumbledger.operators.sieve import split_by_bloom_filter
from plumbledger.sources.releases import Release


@pytest.mark.parametrize(("words", "most_possible"), [(1 << 19, 110), (1, 5000)])
def test_bloom_filter_has_no_false_negatives(
    spark, no_broadcast, monkeypatch, words, most_possible
):
    monkeypatch.setattr("plumbledger.operators.sieve._WORDS", words)
    df = spark.range(5000).selectExpr("id", "nullif(id, 0) AS key")
    lookup_df = spark.range(0, 5000, 50).selectExpr("int(nullif(id, 0)) AS key")
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_by_bloom_filter(df, lookup_df, "key")
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
    assert (
        set(range(0, 5000, 50)) <= set(candidate_ids)
        and len(candidate_ids) <= most_possible
    )


def test_read_after_upsert_does_not_shuffle_unchanged_rows(spark, no_broadcast):
    release = Release(spark)
    release.write(
        "lines", spark.range(0, 5000, numPartitions=1).withColumn("step", F.lit(0))
    )
    updates_df = spark.range(0, 5000, 50, numPartitions=1).withColumn("step", F.lit(1))
    release.upsert(
        "lines", updates_df, ["id"], delete=spark.range(1, 5000, 50, numPartitions=1)
    )

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = (
            release.read("lines").withColumn("task", F.spark_partition_id()).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = [(n, int(n % 50 == 0)) for n in range(5000) if n % 50 != 1]
    assert sorted(row[:2] for row in rows) == expected
    assert len({row.task for row in rows if row.step == 0}) == 1
