import logging
import os
from pathlib import Path

import pytest

from plumbledger.session import start_session
from tests.support.awkward import make_edge_case_tables
from tests.support.exports import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            # Use a zone with daylight saving to expose results that depend on the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so lookups use the code path for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def small_partitions(monkeypatch):
    """Lower the partitioning thresholds so merges partition even tiny tables."""
    for name, value in {
        "PARTITION_BYTES": 1,
        "MAX_PARTITIONS": 7,
        "IDS_PER_RUN": 8,
    }.items():
        monkeypatch.setattr(f"plumbledger.sources.releases.{name}", value)


@pytest.fixture(params=["whole", "partitioned"])
def either_layout(request):
    """Run a test with single-partition tables, and again with `small_partitions`."""
    if request.param == "partitioned":
        request.getfixturevalue("small_partitions")


@pytest.fixture
def reported(caplog):
    """Return a function that gets the arguments of the single log record containing a phrase."""
    caplog.set_level(logging.INFO, "plumbledger")

    def get_log_args(phrase: str):
        [log_record] = [
            record for record in caplog.records if phrase in record.getMessage()
        ]
        return log_record.args

    return get_log_args


@pytest.fixture(params=["sample", "awkward", "empty"])
def source(request) -> str:
    """Return an export directory, disabling broadcast joins for the edge-case dataset."""
    if request.param == "awkward":
        request.getfixturevalue("no_broadcast")
    return request.getfixturevalue(request.param)
