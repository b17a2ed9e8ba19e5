"""Shared helpers for corpus operators: word matching, text UDFs, corpus-wide sums and decision table joins."""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from outskirts.functions.columns import slot
from outskirts.operators.partitioning import join_lookup

# A word is a run of characters other than ASCII whitespace. ``bytes.split`` uses exactly the same delimiters.
WORD = r"[^\x20\x09-\x0D]+"
# Estimated size of a row with a few numeric columns in a broadcast hash table, excluding its key.
LOOKUP_ROW_BYTES = 128


class _PickleByValue:
    def __init__(self, value: object):
        self.value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(df: DataFrame, model: object) -> Broadcast:
    """Broadcast a bounded-size model in the session of ``df``. Its class is cloudpickled with it, like a closure."""
    return df.sparkSession.sparkContext.broadcast(_PickleByValue(model))


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("string"), lit("")).cast("binary")


def values(column: pa.Array) -> Iterator:
    """Lazily convert an Arrow array to Python values, so that a batch of long texts is never in memory twice."""
    return (value.as_py() for value in column)


def apply_text_udf(
    function: Callable[[bytes], object], result_type: str, column: str = "text"
) -> Column:
    """Apply ``function`` to the UTF-8 bytes of each text, using a batched Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(function, values(texts)), arrow_type, size=len(texts))

    return arrow_udf(process_batch, spark_type)(to_utf8_bytes(column))


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names.

    The struct is evaluated once per row, as Spark does not push later filters through the generator that unpacks it.
    """
    field_names = df.select(inline(array(struct_col))).columns
    aliases = [slot(position) for position in range(len(df.columns))]
    retained = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if name.lower() not in field_names
    }
    expanded = df.select("*", inline(array(struct_col))).toDF(*aliases, *field_names)
    return expanded.select(*retained, *field_names).toDF(
        *retained.values(), *field_names
    )


def sum_vectors(
    df: DataFrame,
    length: int,
    vectorize: Callable[[Iterator[pa.RecordBatch]], Iterable],
) -> np.ndarray:
    """Sum the vectors that ``vectorize`` produces from each partition's batches, across all partitions.

    Partial sums are merged in a shuffle, so the driver collects at most ``length`` rows regardless of the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for vector in vectorize(batches):
            total += vector
        indices = np.flatnonzero(total)
        yield pa.record_batch({"place": indices, "amount": total[indices]})

    sums = (
        df.mapInArrow(sum_partition, "place bigint, amount double")
        .groupBy("place")
        .sum("amount")
        .toArrow()
    )
    result = np.zeros(length)
    result[sums[0].to_numpy()] = sums[1].to_numpy()
    return result


def row_key(*columns: str) -> Column:
    """Build a composite key from ``doc_id`` and a hash of ``columns``, since ids may be null or duplicated."""
    content_hash = xxhash64(*columns, *map(isnull, columns))
    return struct(col("doc_id").alias("doc_id"), content_hash.alias("content"))


def join_salted_lookup(
    df: DataFrame, lookup: DataFrame, key: str, key_counts: DataFrame
) -> DataFrame:
    """Left-join a lookup table that grows with the corpus, salting hot keys and adding no broadcast hint."""
    return join_lookup(df, lookup, key, lookup_bytes=sys.maxsize, key_counts=key_counts)


def join_decisions(docs: DataFrame, key: Column, decisions: DataFrame) -> DataFrame:
    """Left-join a materialized table with one row per ``key``, whose ``n_rows`` is that key's row count in ``docs``.

    The document columns get positional aliases to avoid name collisions; ``restore_columns`` renames them back.
    """
    keyed = docs.select("*", key).toDF(*map(slot, range(len(docs.columns))), "key")
    return join_salted_lookup(keyed, decisions, "key", decisions)


def restore_columns(joined: DataFrame, docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Restore the columns of ``docs`` after ``join_decisions`` and add ``extra_cols``, replacing same-named ones."""
    retained = {
        slot(position): name
        for position, name in enumerate(docs.columns)
        if name.lower() not in extra_cols
    }
    return joined.select(*retained, *extra_cols).toDF(*retained.values(), *extra_cols)


def with_sampled_labels(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return every document's ``text``, with a 0/1 ``label`` for up to ``max_rows`` labelled ids sampled by hash.

    Label rows with a null label or id are ignored, and conflicting labels resolve to 1. Only the sampled ids are
    broadcast, so no text is shuffled.
    """
    non_null = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).dropna()
    shuffled = (
        non_null.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(shuffled.limit(max_rows)), "doc_id", "left")
        .drop("doc_id")
    )
