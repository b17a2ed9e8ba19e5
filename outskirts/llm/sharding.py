"""Balance shards by byte size using Karmarkar-Karp differencing, co-locating identical texts."""

from __future__ import annotations

import heapq
import math
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from outskirts.llm.rows import (
    join_decisions,
    join_salted_lookup,
    restore_columns,
    to_utf8_bytes,
)
from outskirts.operators.partitioning import with_prefix_sums
from outskirts.storage import materialize

# Each task balances a pool of about this many groups per shard.
POOL_GROUPS_PER_SHARD = 96
# A pool can balance groups that are at least this many times smaller than its share of one shard.
_LIGHT_FACTOR = 4


def assign_shards(docs: DataFrame, n_shards: int, group: str = "text") -> DataFrame:
    """Return each document's ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and group ``key``.

    A document's size is its text's UTF-8 byte length plus 8 for the id. Documents with the same value in the
    ``group`` column share a shard, with null treated as empty. A group larger than the average shard gets its own.
    Slots are 0-based within a shard and ordered by ``doc_id``, nulls first; duplicate rows get distinct slots.
    Texts are hashed without truncation, other columns are ignored, and empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    rows = materialize(
        docs.select(
            "doc_id",
            (octet_length(to_utf8_bytes()).cast("bigint") + 8).alias("size"),
            crc32(to_utf8_bytes()).alias("text_crc32"),
            _digest(group).alias("key"),
            monotonically_increasing_id().alias("row_no"),
        )
    )
    groups = materialize(
        rows.groupBy("key").agg(
            F.sum("size").alias("n_bytes"), count("*").alias("n_rows")
        )
    )
    sharded = join_salted_lookup(
        rows, balance_groups(groups, n_shards).select("key", "shard"), "key", groups
    )
    return with_prefix_sums(
        sharded, ["doc_id", "key", "row_no"], {"slot": "1"}, ["shard"], rows.count()
    ).drop("row_no")


def write_shards(
    docs: DataFrame, n_shards: int, path: str, group: str = "text"
) -> None:
    """Write the documents as Parquet partitioned by ``shard``. ``path`` must not already exist."""
    assignments = (
        assign_shards(docs, n_shards, group)
        .groupBy("key", "shard")
        .agg(count("*").alias("n_rows"))
    )
    sharded = join_decisions(docs, _digest(group), materialize(assignments)).hint(
        "rebalance", "shard"
    )
    restore_columns(sharded, docs, "shard").write.partitionBy("shard").parquet(path)


def _digest(column: str) -> Column:
    return unhex(sha2(to_utf8_bytes(column), 256))


def balance_groups(groups: DataFrame, n_shards: int) -> DataFrame:
    """Assign a ``shard`` to each row of a materialized table of ``key`` and ``n_bytes``.

    Groups are hash-partitioned into pools that are balanced in parallel. The few that are too large for a pool are
    assigned first, recursively. Each pool then starts from its share of the resulting loads and corrects the skew.
    """
    n_groups, n_bytes = groups.selectExpr(
        "count(*)", "coalesce(sum(n_bytes), 0)"
    ).first()
    n_pools = max(1, math.ceil(n_groups / (POOL_GROUPS_PER_SHARD * n_shards)))
    if n_pools == 1:
        return _balance_pools(groups, 1, np.zeros(n_shards))

    is_large = col("n_bytes") > n_bytes / (n_pools * n_shards * _LIGHT_FACTOR)
    large_groups = balance_groups(groups.filter(is_large), n_shards)
    loads = np.zeros(n_shards)
    for shard, load in large_groups.groupBy("shard").sum("n_bytes").collect():
        loads[shard] = load
    return large_groups.unionByName(
        _balance_pools(
            groups.filter(~is_large), n_pools, loads / (n_bytes - loads.sum())
        )
    )


def _balance_pools(
    groups: DataFrame, n_pools: int, loads_per_byte: np.ndarray
) -> DataFrame:
    def balance_pool(pool: pa.Table) -> pa.Table:
        pool = pool.select(["key", "n_bytes"]).sort_by("key")
        sizes = pool["n_bytes"].to_pylist()
        return pool.append_column(
            "shard", pa.array(largest_differencing(sizes, loads_per_byte * sum(sizes)))
        )

    pools = groups.select(
        "key", "n_bytes", pmod(xxhash64("key"), lit(n_pools)).alias("pool")
    ).groupBy("pool")
    return materialize(
        pools.applyInArrow(balance_pool, "key binary, n_bytes bigint, shard int")
    )


def largest_differencing(sizes: Sequence[int], loads: Sequence[float]) -> np.ndarray:
    """Return the shard assigned to each item, given the shards' initial ``loads``.

    Each item starts as its own partial partition. The two partitions with the largest spread are merged, pairing
    the largest subset of one with the smallest of the other, until one remains. A partition lists its non-empty
    subsets as [sum, members] by descending sum. The sentinel member ~s marks the subset assigned to shard s.
    """
    n_shards, by_sum = len(loads), itemgetter(0)
    shards = sorted(
        ([float(load), [~shard]] for shard, load in enumerate(loads)),
        key=by_sum,
        reverse=True,
    )
    partitions = [(-size, item, [[size, [item]]]) for item, size in enumerate(sizes)]
    partitions.append((shards[-1][0] - shards[0][0], -1, shards))
    heapq.heapify(partitions)

    while len(partitions) > 1:
        (_, tiebreaker, subsets), (_, _, other_subsets) = heapq.heappop(
            partitions
        ), heapq.heappop(partitions)
        n_empty = n_shards - len(subsets)
        for subset, (size, members) in zip(reversed(subsets), other_subsets[n_empty:]):
            subset[0] += size
            subset[1] += members
        subsets = sorted(subsets + other_subsets[:n_empty], key=by_sum, reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == n_shards else 0
        heapq.heappush(partitions, (min_sum - subsets[0][0], tiebreaker, subsets))

    assignments = np.empty(len(sizes), np.int32)
    for _, members in partitions[0][2]:
        sentinel, *items = sorted(members)
        assignments[items] = ~sentinel
    return assignments
