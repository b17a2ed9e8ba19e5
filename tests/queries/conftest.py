from functools import cache
from pathlib import Path

import pandas as pd
import pytest

from outskirts.queries import (
    encoding,
    explanations,
    features,
    inbox,
    incremental,
    maps,
    profiling,
    reports,
    scoring,
    tuning,
)
from outskirts.queries.datasets import CHANNELS
from tests import brute_force
from tests.queries.inputs import TABLES_BY_JOB


@pytest.fixture(autouse=True)
def confined(monkeypatch, tmp_path_factory):
    """Make a job see only its own tables. Every job that a test calls through its module is so confined."""

    def confine(query):
        def on_own_tables(spark, data_dir: str, *arguments):
            folder = tmp_path_factory.mktemp("tables")
            for name in TABLES_BY_JOB[query.__name__]:
                (folder / f"{name}.parquet").symlink_to(
                    Path(data_dir, f"{name}.parquet").resolve()
                )
            return query(spark, str(folder), *arguments)

        return on_own_tables

    for module in (
        encoding,
        explanations,
        features,
        inbox,
        incremental,
        maps,
        profiling,
        reports,
        scoring,
        tuning,
    ):
        for name in TABLES_BY_JOB.keys() & vars(module).keys():
            if getattr(module, name).__module__ == module.__name__:
                monkeypatch.setattr(module, name, confine(getattr(module, name)))
    return confine


@pytest.fixture(scope="session")
def table(data_dir):
    """A table by name, in pandas, sorted by its first column."""

    @cache
    def read(name: str) -> pd.DataFrame:
        frame = pd.read_parquet(Path(data_dir) / f"{name}.parquet")
        return frame.sort_values(frame.columns[0], ignore_index=True)

    return read


@pytest.fixture(scope="session")
def payment_preparation(table):
    return brute_force.Preparation(table("payments").drop(columns="payment_id"))


@pytest.fixture(scope="session")
def channel_preparation(table):
    return brute_force.Preparation(table("sensor_readings")[CHANNELS])
