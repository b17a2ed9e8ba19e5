import os
from pathlib import Path

import pytest

from outskirts import storage
from outskirts.operators import (
    categories,
    group_forests,
    moments,
    partitioning,
    quantiles,
)
from outskirts.session import build_session, session_config


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that the ready-made jobs run on",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "outskirts-tests",
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.buffer.pageSize": "1m",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "4",
            # Use a time zone with daylight saving time to expose time-zone-dependent logic.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(request) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--tables"))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Lower the size thresholds so that small inputs exercise the code paths for very large tables."""
    monkeypatch.setattr(categories, "INLINE_BYTES", 0)
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(partitioning, "TASK_ROWS", 20)
    monkeypatch.setattr(quantiles, "MIN_SAMPLE", 200)
    monkeypatch.setattr(quantiles, "VALUES_PER_PASS", 10_000)
    monkeypatch.setattr(moments, "MAX_FETCHED", 2)
    monkeypatch.setattr(group_forests, "CHUNK_ROWS", 150)
    config = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_config(spark, config):
        yield


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


@pytest.fixture
def written(monkeypatch):
    """Record the latest scratch path allocated for each label by the job under test."""
    paths = {}
    original_scratch_path = storage.scratch_path

    def record_scratch_path(spark, label: str) -> str:
        paths[label] = original_scratch_path(spark, label)
        return paths[label]

    monkeypatch.setattr(storage, "scratch_path", record_scratch_path)
    return paths
