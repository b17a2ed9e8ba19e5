"""Helpers for wide tables with arbitrary column names.

Names from CSV headers may contain dots, spaces and quotes, or differ only in case, so operators reference
input columns by position. Wide projections are written as SQL strings, which costs one JVM call
per column instead of one per operator.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, get, lit
from pyspark.sql.types import DataType, DoubleType, FloatType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

FEATURES = "features"


def slot(position: int) -> str:
    """Return the positional alias of the column at ``position``."""
    return f"_c{position}"


def alias_by_position(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return the DataFrame with positional column aliases, and a mapping from original name to alias."""
    aliases = {name: slot(position) for position, name in enumerate(df.columns)}
    if len(aliases) < len(df.columns):
        raise ValueError(f"column names must be distinct: {df.columns}")
    return df.toDF(*aliases.values()), aliases


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select columns by their exact names."""
    aliased_df, aliases = alias_by_position(df)
    return aliased_df.selectExpr(*(aliases[name] for name in names)).toDF(*names)


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def is_floating(data_type: DataType) -> bool:
    return isinstance(data_type, (FloatType, DoubleType))


def make_unique_name(name: str, existing_names: Collection[str]) -> str:
    """Return ``name``, appending the first available suffix (.1, .2, ...) if it already exists."""
    if name not in existing_names:
        return name
    return next(
        candidate
        for k in count(1)
        if (candidate := f"{name}.{k}") not in existing_names
    )


def make_unique_names(
    names: Iterable[str], existing_names: Iterable[str] = ()
) -> list[str]:
    used, result = set(existing_names), []
    for name in names:
        result.append(make_unique_name(name, used))
        used.add(result[-1])
    return result


def number(column: str) -> str:
    """Return SQL that casts a column to double and replaces NaN with null."""
    return f"nanvl(try_cast({column} AS double), NULL)"


def double(value: float) -> str:
    """Format a value as a SQL double without losing precision."""
    value = float(value)
    return f"({value!r}D)" if math.isfinite(value) else f"double('{value}')"


def double_array(values: Iterable[float]) -> str:
    return array_of(map(double, values), "double")


def to_literal(value: object) -> Column:
    """Convert a collected value to a literal column. Unlike ``lit``, this also supports structs."""
    if isinstance(value, Row):
        return F.struct(
            *(to_literal(field).alias(name) for name, field in value.asDict().items())
        )
    return lit(value)


def total(terms: Sequence[str]) -> str:
    """Return SQL for a sum, built as a balanced tree so that thousands of terms do not overflow the planner's stack."""
    mid = len(terms) // 2
    return f"({total(terms[:mid])} + {total(terms[mid:])})" if mid else terms[0]


def name_at(names: Sequence[str], position: str | Column) -> Column:
    return get(lit(list(names)).cast("array<string>"), position)


def unpivot_array(
    df: DataFrame, id_columns: Sequence[str], array_expr: str, names: Sequence[str]
) -> DataFrame:
    """Explode ``array_expr`` into one row per element, with ``id_columns``, position, name and value."""
    exploded_df = df.selectExpr(
        *id_columns, f"posexplode({array_expr}) AS (position, value)"
    )
    return exploded_df.select(
        *id_columns, "position", name_at(names, "position").alias("name"), "value"
    )


def array_of(values: Iterable[str], element_type: str) -> str:
    """Return SQL for an array that has the given element type even if it is empty."""
    return f"cast(array({', '.join(values)}) AS array<{element_type}>)"


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of fitted values or column statistics, whose size is independent of the input row count."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def aggregate_by_feature(
    cells_df: DataFrame, names: Sequence[str], agg_exprs: Mapping[str, str]
) -> DataFrame:
    """Aggregate cells by ``feature_no`` into one row per name. Features without cells get 0 for counts (``n_*``)."""
    summary_df = cells_df.groupBy("feature_no").agg(
        *(expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
    )
    features_df = create_small_dataframe(
        cells_df.sparkSession, enumerate(names), "feature_no int, feature string"
    )
    select_exprs = (
        f"coalesce({name}, 0) AS {name}" if name.startswith("n_") else name
        for name in agg_exprs
    )
    return features_df.join(broadcast(summary_df), "feature_no", "left").selectExpr(
        "feature", *select_exprs
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """View a column of equal-length double arrays as a matrix, skipping null arrays."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return (
        vectors.flatten().to_numpy().reshape(len(vectors) - vectors.null_count, width)
    )
