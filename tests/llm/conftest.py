import pyarrow.parquet as pq
import pytest

from outskirts.llm import (
    components,
    hamming,
    language_model,
    mixing,
    packing,
    search,
    sharding,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_with_conflicts


@pytest.fixture
def small_limits(as_if_huge, monkeypatch):
    """Lower the pool, block and cache sizes so that small inputs exercise the code paths for a very large corpus."""
    monkeypatch.setattr(components, "MAX_HELD_LINKS", 20)
    monkeypatch.setattr(hamming, "CELL_ROWS", 16)
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 5)
    monkeypatch.setattr(mixing, "CHUNK_ROWS", 100)
    monkeypatch.setattr(packing, "POOL_PIECES", 100)
    monkeypatch.setattr(search, "SHARD_ROWS", 20)
    monkeypatch.setattr(search, "BLOCK_ROWS", 8)
    monkeypatch.setattr(search, "LEAF_ROWS", 4)
    monkeypatch.setattr(sharding, "POOL_GROUPS_PER_SHARD", 24)


@pytest.fixture
def odd_docs(spark):
    return make_documents_with_conflicts(spark, EDGE_CASE_ROWS)


@pytest.fixture
def no_docs(spark):
    return make_documents_with_conflicts(spark, [])


@pytest.fixture(scope="session")
def stored(data_dir):
    """Return a function that reads a Parquet table's rows from the data directory without Spark."""
    return lambda table_name: pq.read_table(
        f"{data_dir}/{table_name}.parquet"
    ).to_pylist()
