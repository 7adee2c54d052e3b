import random
from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from plumbledger.operators.frames import summary_table
from plumbledger.session import run_concurrently, unsorted_writes
from plumbledger.sources.releases import CHANGE_SETS_BEFORE_REWRITE, Release
from plumbledger.sources.workspace import materialize, scratch_block, get_shared_folder


def get_input_folders(df) -> set[Path]:
    return {Path(file).parent for file in df.inputFiles()}


def test_publish_is_atomic_across_tables(spark, tmp_path):
    release = Release(spark, tmp_path)
    release.write("a", spark.range(2))
    release.write("b", spark.range(3))
    release.note(rows=5)
    assert list(Release(spark, tmp_path)) == []

    release.publish()

    reader = Release(spark, tmp_path)
    assert (list(reader), reader.read("b").count(), reader.report) == (
        ["a", "b"],
        3,
        {"rows": 5},
    )


def test_earlier_versions_stay_readable(spark, tmp_path):
    for row_count in (1, 2):
        release = Release(spark, tmp_path)
        assert release.append("a", spark.range(row_count)).count() == row_count
        release.publish()
    for version in range(3, 12):
        release.publish()
        assert Release(spark, tmp_path).version == version
    assert Release(spark, tmp_path).read("a").count() == 3
    assert Release(spark, tmp_path, version=1).read("a").count() == 1


def test_stale_writer_cannot_publish(spark, tmp_path):
    slow_writer = Release(spark, tmp_path)
    fast_writer = Release(spark, tmp_path)
    fast_writer.note(by="fast")
    fast_writer.publish()
    with pytest.raises(FileExistsError):
        slow_writer.publish()
    assert Release(spark, tmp_path).report == {"by": "fast"}


def test_withdraw_rolls_back_to_published_state(spark, tmp_path):
    release = Release(spark, tmp_path)
    release.write("a", spark.range(1))
    release.publish()
    release.write("a", spark.range(5))
    release.write("b", spark.range(5))
    release.withdraw("a", "b")
    assert (list(release), release.read("a").count()) == (["a"], 1)


def test_report_contains_run_metrics_and_persisted_state(spark, tmp_path):
    first_release = Release(spark, tmp_path)
    first_release.note(rows=5)
    first_release.remember(issued=2)
    first_release.publish()
    Release(spark, tmp_path).publish()
    assert Release(spark, tmp_path, version=1).report == {"rows": 5, "issued": 2}
    assert Release(spark, tmp_path).report == {"issued": 2}


def test_split_writes_multiple_tables_and_drops_stale_state(spark, tmp_path):
    release = Release(spark, tmp_path)
    df = spark.range(4).withColumn("twice", 2 * F.col("id"))
    release.write("low.index", df)
    for limit in (1, 9):
        release.split(df, F.col("id") < limit, {"low": ["id"]}, {"high": ["twice"]})
        assert sorted(release.read("low").collect()) == [(n,) for n in range(4)[:limit]]
        assert sorted(release.read("high").collect()) == [
            (2 * n,) for n in range(4)[limit:]
        ]
    assert "low.index" not in release
    assert {path.name for path in tmp_path.iterdir()} == {"low", "low.index", "high"}


def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    rng, expected, release = random.Random(8), {}, Release(spark, tmp_path)
    for step in range(CHANGE_SETS_BEFORE_REWRITE + 3):
        deletes, upserts = rng.sample(range(20), 4), dict.fromkeys(
            rng.sample(range(20), 5), step
        )
        expected = {
            key: value for key, value in expected.items() if key not in deletes
        } | upserts
        df = summary_table(spark, upserts.items(), "key int, value int")
        written_df = release.upsert(
            "a", df, ["key"], summary_table(spark, zip(deletes), "key int")
        )
        assert dict(written_df.collect()) == upserts
        assert sorted(map(tuple, release.read("a").collect())) == sorted(
            expected.items()
        )
    assert len(get_input_folders(release.read("a"))) < CHANGE_SETS_BEFORE_REWRITE


def test_small_incremental_writes_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("plumbledger.sources.releases.MAX_FOLDERS", 3)
    release = Release(spark, tmp_path)
    for step in range(7):
        release.append("grown", spark.range(step, step + 1))
        release.upsert(
            "changed", spark.range(step, 7).withColumn("step", F.lit(step)), ["id"]
        )

    appended_df = release.read("grown")
    upserted_df = release.read("changed")
    assert sorted(appended_df.collect()) == [(n,) for n in range(7)]
    assert sorted(upserted_df.collect()) == [(n, n) for n in range(7)]
    assert [len(get_input_folders(df)) for df in (appended_df, upserted_df)] == [3, 4]


def test_intermediate_tables_stay_in_checkpoint_dir_until_scratch_block_exits(spark):
    def materialize_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    unscoped_file = materialize_file()
    with scratch_block(spark):
        [scoped_file] = run_concurrently(spark, materialize_file)
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_overlapping_writes_restore_session_config(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    with ExitStack() as stack:
        with unsorted_writes(spark):
            stack.enter_context(unsorted_writes(spark))
        assert spark.conf.get(conf_key) == "3"
    assert spark.conf.get(conf_key, None) is None

    custom_session = spark.newSession()
    custom_session.conf.set(conf_key, "7")
    with unsorted_writes(custom_session):
        assert custom_session.conf.get(conf_key) == "7"
    assert custom_session.conf.get(conf_key) == "7"
