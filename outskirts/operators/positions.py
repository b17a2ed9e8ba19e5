"""Assign zero-based row positions in source order, without sorting or shuffling the rows.

A locator column is added to each row at scan time. Once the rows are materialized, the row count of each
contiguous segment is used to convert the locators to positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    replace,
    spark_partition_id,
    struct,
    url_decode,
    xxhash64,
)

from outskirts.operators.partitioning import join_lookup, with_prefix_sums
from outskirts.storage import materialize

_OFFSET_BYTES = 48


def _origin(df: DataFrame):
    """Return the logical plan node that determines row order, skipping projections and filters."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node


def has_row_order(df: DataFrame) -> bool:
    """Return whether the rows come directly from a source or a sort. Row order is undefined after a join or aggregation."""
    origin = _origin(df)
    return origin.children().isEmpty() or origin.nodeName() == "Sort"


def row_locator(df: DataFrame) -> Column:
    """Build a locator struct: the row's segment (``stretch``), ordered by file path and offset, and an increasing ID."""
    segment_cols = [spark_partition_id().alias("partition")]
    if _origin(df).nodeName() == "LogicalRelation" and df.inputFiles():
        # Spark assigns file splits to partitions by size, so the partition ID alone does not reflect source order.
        path = url_decode(replace(input_file_name(), lit("+"), lit("%2B")))
        segment_cols = [
            path.alias("file"),
            input_file_block_start().alias("block"),
            *segment_cols,
        ]
    return struct(
        struct(*segment_cols).alias("stretch"),
        monotonically_increasing_id().alias("number"),
    )


def locators_to_positions(materialized_df: DataFrame, column: str) -> DataFrame:
    """Replace the locators in ``column`` of a materialized DataFrame with row positions from 0 to n - 1."""
    segments_df = materialize(
        materialized_df.groupBy(f"{column}.stretch").agg(
            F.min(f"{column}.number").alias("first"), count("*").alias("n_rows")
        )
    ).withColumn("_stretch", xxhash64("stretch"))
    n_segments = segments_df.count()
    starts_df = with_prefix_sums(
        segments_df, ["stretch"], {"start": "n_rows"}, n_rows=n_segments
    )
    offsets_df = starts_df.selectExpr("_stretch", "start - first AS _offset")
    keyed_df = materialized_df.withColumn("_stretch", xxhash64(f"{column}.stretch"))
    joined_df = join_lookup(
        keyed_df, offsets_df, "_stretch", n_segments * _OFFSET_BYTES, segments_df
    )
    return joined_df.withColumn(column, expr(f"{column}.number + _offset")).drop(
        "_stretch", "_offset"
    )
