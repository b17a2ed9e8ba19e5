"""Test helpers for building small DataFrames and comparing results regardless of row order."""

import io
import math
import uuid
from contextlib import redirect_stdout

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from outskirts.functions.columns import create_small_dataframe


def collect_rows(table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    if isinstance(table, pa.Table):
        return list(zip(*(column.to_pylist() for column in table.columns)))
    return [tuple(row) for row in table]


def to_pandas(df: DataFrame, *sort_cols: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return pdf.sort_values(list(sort_cols), ignore_index=True) if sort_cols else pdf


def _sort_key(row: tuple):
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return exact, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isnan(a)
            and math.isnan(b)
            or math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
        )
    return a == b


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def make_table(spark, schema: str, rows, partitions: int = 3) -> DataFrame:
    """Create a repartitioned DataFrame so that the code under test cannot rely on row order."""
    return create_small_dataframe(spark, rows, schema).repartition(partitions)


def make_column_table(spark, data_type: str, values) -> DataFrame:
    """Create a DataFrame with a zero-based ``id`` key and the given values in column ``x``."""
    return make_table(spark, f"id bigint, x {data_type}", enumerate(values))


def collect_column(df: DataFrame, column: str = "x") -> list:
    return [
        value
        for _, value in sorted(
            collect_rows(df.select("id", column)), key=lambda row: row[0]
        )
    ]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def count_input_rows(spark, action) -> list[int]:
    """Run an action and return the input row count of each stage that read rows from a source."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    jvm_context = context._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(tag),
    )
    stages = sorted(
        {
            stage
            for job in jobs
            for stage in job.stageIds
            if context.statusTracker().getStageInfo(stage)
        }
    )
    return [
        n_rows
        for stage in stages
        if (n_rows := jvm_context.statusStore().lastStageAttempt(stage).inputRecords())
    ]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of shuffle records written."""
    df.collect()
    n_rows = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            n_rows += node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            stack += [node.children().apply(i) for i in range(node.children().size())]
    assert n_rows, "the plan has no shuffle"
    return n_rows
