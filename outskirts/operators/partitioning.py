"""Partitioning and skew helpers: repartitioning small inputs, salted joins on hot keys, and distributed prefix sums."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from outskirts.functions.columns import create_small_dataframe
from outskirts.storage import materialize

BROADCAST_BYTES = 64 * 2**20
TASK_BYTES = 128 * 2**20
TASK_ROWS = 1_000_000
# An input with this many bytes per core has enough row groups to use every core.
_SPREAD_BYTES = 24 * 2**20
_UNKNOWN_SIZE = 2**63 - 1
# Any key ranked below this limit by frequency accounts for less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether ``df`` is read from a few small files. Spark splits input by size, so these leave cores idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_source_bytes(df)
    return (
        n_bytes is not None
        and n_bytes < n_cores * _SPREAD_BYTES
        and len(df.inputFiles()) < n_cores
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive work. Large inputs are returned unchanged."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if is_underpartitioned(df)
        else df
    )


def estimate_task_count(df: DataFrame, share: float = 1.0) -> int:
    """Estimate how many short tasks are needed for the fraction ``share`` of the source data; at least one per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores, int(share * (estimate_source_bytes(df) or 0) / _SPREAD_BYTES))


def estimate_source_bytes(df: DataFrame) -> int | None:
    """Estimate the source size in bytes from plan statistics, without running a job. Return None if unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    n_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return n_bytes if n_bytes < _UNKNOWN_SIZE else None


def _with_salt_count(df: DataFrame, key: str, key_counts: DataFrame) -> DataFrame:
    hot_keys_df = (
        key_counts.filter(f"n_rows > {TASK_ROWS}")
        .groupBy(xxhash64(key).alias("_hash"))
        .agg(F.expr(f"int(ceil(sum(n_rows) / {TASK_ROWS}))").alias("_n_salts"))
        .orderBy(desc("_n_salts"), "_hash")
        .limit(_MAX_HOT_KEYS)
    )
    joined_df = df.join(broadcast(hot_keys_df), xxhash64(key) == col("_hash"), "left")
    return joined_df.withColumn("_n_salts", F.expr("coalesce(_n_salts, 1)")).drop(
        "_hash"
    )


def with_salt(df: DataFrame, key: str, key_counts: DataFrame) -> DataFrame:
    """Add a ``_salt`` column that splits each hot key into task-sized buckets and is 0 for all other keys.

    ``key_counts`` has the columns ``key`` and ``n_rows``. The salt is derived from the input partition ID,
    so it spreads even duplicate rows and is stable across task retries.
    """
    salted_df = _with_salt_count(df, key, key_counts).withColumn(
        "_salt", F.expr("spark_partition_id() % _n_salts")
    )
    return salted_df.drop("_n_salts")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    lookup_bytes: int,
    key_counts: DataFrame,
) -> DataFrame:
    """Left-join a lookup table that has one row per key, using null-safe equality.

    The lookup is broadcast if ``lookup_bytes`` is within the broadcast threshold. Otherwise a shuffle join is
    used, with the hot keys in ``key_counts`` salted and their lookup rows replicated for each salt.
    """
    join_condition = f"{key} <=> _lookup_key"
    if lookup_bytes <= BROADCAST_BYTES:
        lookup_df = broadcast(lookup_df)
    else:
        df = with_salt(df, key, key_counts)
        salt_counts_df = _with_salt_count(lookup_df, key, key_counts)
        lookup_df = salt_counts_df.withColumn(
            "_lookup_salt", F.expr("explode(sequence(0, _n_salts - 1))")
        ).drop("_n_salts")
        join_condition += " AND _salt = _lookup_salt"
    joined_df = df.join(
        lookup_df.withColumnRenamed(key, "_lookup_key"), F.expr(join_condition), "left"
    )
    return joined_df.drop("_lookup_key", "_salt", "_lookup_salt")


def with_prefix_sums(
    df: DataFrame,
    order: Sequence[str],
    sum_exprs: Mapping[str, str],
    by: Sequence[str] = (),
    n_rows: int | None = None,
) -> DataFrame:
    """Add a per-group exclusive prefix sum for each ``{column name: integer SQL expression}`` in ``sum_exprs``.

    Rows are range-partitioned by the sort order and each partition is offset by the totals of the preceding
    ones, so groups can be of any size. If ``n_rows`` shows that all rows fit in one task, a plain window is used.
    """
    if n_rows is not None and n_rows <= TASK_ROWS:
        return _with_window_prefix_sums(df, by, order, sum_exprs)

    # Range boundaries are resampled on every execution, so materialize the partition assignment to keep it stable.
    partitioned_df = materialize(
        df.repartitionByRange(*by, *order).withColumn("_range", spark_partition_id())
    )
    partitioned_df = partitioned_df.withColumn("_group", to_json(struct(*by)))
    offsets = list(_compute_range_offsets(partitioned_df, by, sum_exprs))
    offsets_ddl = ", ".join(f"_carried_{name} bigint" for name in sum_exprs)
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, f"_range int, _group string, {offsets_ddl}"
    )

    repartitioned_df = partitioned_df.repartitionById(
        1 + max((row[0] for row in offsets), default=0), "_range"
    )
    return (
        _with_window_prefix_sums(repartitioned_df, ["_range", *by], order, sum_exprs)
        .join(broadcast(offsets_df), ["_range", "_group"], "left")
        .selectExpr(
            *df.columns,
            *(f"{name} + coalesce(_carried_{name}, 0) AS {name}" for name in sum_exprs),
        )
    )


def _with_window_prefix_sums(
    df: DataFrame, by: Sequence[str], order: Sequence[str], sum_exprs: Mapping[str, str]
) -> DataFrame:
    window = (
        Window.partitionBy(*by)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: coalesce(F.sum(F.expr(expr)).over(window), lit(0))
            for name, expr in sum_exprs.items()
        }
    )


def _compute_range_offsets(
    partitioned_df: DataFrame, by: Sequence[str], sum_exprs: Mapping[str, str]
) -> Iterator[tuple]:
    """Yield each range's ID, first group and that group's preceding totals. No other group can start in an earlier range."""
    boundaries_df = (
        partitioned_df.groupBy("_range", struct(*by).alias("key"))
        .agg(
            array(*(F.sum(F.expr(expr)) for expr in sum_exprs.values())).alias("totals")
        )
        .groupBy("_range")
        .agg(to_json(F.min("key")), to_json(F.max("key")), max_by("totals", "key"))
    )
    running_totals = defaultdict(lambda: [0] * len(sum_exprs))
    for range_id, first_group, last_group, last_totals in sorted(
        boundaries_df.collect()
    ):
        yield range_id, first_group, *running_totals[first_group]
        running_totals[last_group] = [
            total + subtotal
            for total, subtotal in zip(running_totals[last_group], last_totals)
        ]
