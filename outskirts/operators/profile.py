"""Column profiling: missing values, infinite values, boolean flags and date formats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import BooleanType, DataType, NumericType, StringType

from outskirts.functions.columns import (
    alias_by_position,
    is_floating,
    to_literal,
    number,
    select_columns,
    unpivot_array,
)
from outskirts.functions.dates import DATE_FORMATS, matches_date_format, parse_date
from outskirts.operators import partitioning
from outskirts.operators.dates import detect_free_form_dates
from outskirts.operators.quantiles import MEDIAN, approx_quantile
from outskirts.settings import DEFAULTS, Settings

_COLUMNS_PER_TOP_K = 50
# One in this many keys is sampled, so roughly this many keys precede the smallest sampled key.
_KEYS_PER_SAMPLE = 100 * DEFAULTS.date_sample


@dataclass(frozen=True)
class ColumnProfile:
    """Statistics for one column. Null and NaN count as missing; empty strings do not."""

    name: str
    data_type: DataType
    n_rows: int
    n_missing: int
    n_infinite: int
    is_flag: bool
    n_text_bytes: int
    early_key: int | None = None

    @property
    def missing_ratio(self) -> float | None:
        return self.n_missing / self.n_rows if self.n_rows else None

    def is_sparse(self, missing_limit: float = DEFAULTS.missing_limit) -> bool:
        return (self.missing_ratio or 0) > missing_limit


def profile_columns(table: DataFrame, key: str | None = None) -> list[ColumnProfile]:
    """Profile all columns in one scan. A flag is a boolean column, or a numeric column containing only 0 and 1.

    The profile of ``key``, an integer column, also includes ``early_key``: the minimum of a small sample of its values.
    """
    df, aliases = alias_by_position(table)
    agg_exprs = []
    for field in table.schema:
        column = aliases[field.name]
        value = number(column) if isinstance(field.dataType, NumericType) else column
        # Use arithmetic instead of conditionals to keep the generated code small enough for the JVM to compile.
        finite = f"nanvl({value} * 0, NULL)" if is_floating(field.dataType) else value
        is_flag = str(isinstance(field.dataType, BooleanType))
        if isinstance(field.dataType, NumericType):
            is_flag = f"coalesce(sum(abs({value} * ({value} - 1))), 0) = 0"
        text_bytes = (
            f"coalesce(sum(octet_length({column})), 0)"
            if isinstance(field.dataType, StringType)
            else "0"
        )
        stat_exprs = [f"count({value})", f"count({finite})", is_flag, text_bytes]
        if field.name == key:
            stat_exprs.append(
                f"min({column}) FILTER (WHERE xxhash64({column}) % {_KEYS_PER_SAMPLE} = 0)"
            )
        agg_exprs.append(f"struct({', '.join(stat_exprs)})")
    n_rows, *column_stats = df.selectExpr("count(*)", *agg_exprs).collect()[0]
    return [
        ColumnProfile(
            field.name,
            field.dataType,
            n_rows,
            n_rows - n_values,
            n_values - n_finite,
            *other_stats,
        )
        for field, (n_values, n_finite, *other_stats) in zip(table.schema, column_stats)
    ]


def detect_date_layouts(
    table: DataFrame,
    columns: Sequence[str],
    key: str | None,
    n_rows: int,
    settings: Settings = DEFAULTS,
    early_key: int | None = None,
) -> dict[str, str]:
    """Return the date format of each string column whose first non-null values, in ``key`` order, share a format.

    Free-form date detection uses all values instead, and is the only mode that works without a key.
    Rows up to ``early_key`` are checked first, which usually avoids reading the rest.
    """
    if settings.free_form_dates and columns:
        return detect_free_form_dates(select_columns(table, columns))
    if key is None:
        return {}
    bitmask_expr = " + ".join(
        f"if({matches_date_format('v', fmt)}, {1 << k}, 0)"
        for k, fmt in enumerate(DATE_FORMATS)
    )
    samples = _collect_first_values(
        table, columns, key, n_rows, settings.date_sample, bitmask_expr, early_key
    )
    detected_formats = {}
    for column, sample in samples.items():
        match_counts = {
            fmt: sum(bitmask >> k & 1 for bitmask in sample)
            for k, fmt in enumerate(DATE_FORMATS)
        }
        if sample and max(match_counts.values()) / len(sample) >= settings.date_share:
            detected_formats[column] = max(match_counts, key=match_counts.get)
    return detected_formats


def _collect_first_values(
    table: DataFrame,
    columns: Sequence[str],
    key: str,
    n_rows: int,
    n_values: int,
    expr: str,
    early_key: int | None,
) -> dict[str, list]:
    """Evaluate ``expr``, a SQL expression over ``v``, on the first ``n_values`` non-null values of each column.

    One top-k query usually covers all columns. It is repeated for columns whose non-null values start later,
    with a limit large enough to complete at least one column per attempt.
    """
    df, aliases = alias_by_position(table)
    is_large = n_rows > partitioning.TASK_ROWS
    samples: dict[str, list] = {}
    for attempt in count():
        pending = [column for column in columns if column not in samples][
            :_COLUMNS_PER_TOP_K
        ]
        if not pending:
            return samples
        row_limit = n_values * max(len(pending), 4)
        pending_aliases = ", ".join(aliases[column] for column in pending)
        filtered_df = df.filter(f"coalesce({pending_aliases}) IS NOT NULL")
        # For large tables, filter up to the minimum key of a small sample so that most tasks return no rows.
        upper_bound = early_key
        if upper_bound is None and is_large:
            upper_bound = (
                filtered_df.sample(0.01 / row_limit, attempt)
                .agg(F.min(aliases[key]))
                .collect()[0][0]
            )
        if upper_bound is not None:
            within_bound = col(aliases[key]) <= to_literal(upper_bound)
            # Null keys sort first, but are skipped for large tables.
            filtered_df = filtered_df.filter(
                within_bound if is_large else within_bound | isnull(aliases[key])
            )
        array_expr = (
            f"transform(array({pending_aliases}), v -> if(v IS NULL, NULL, {expr}))"
        )
        rows = [
            row[0]
            for row in filtered_df.orderBy(aliases[key])
            .limit(row_limit)
            .selectExpr(array_expr)
            .collect()
        ]
        is_exhausted = upper_bound is None and len(rows) < row_limit
        for position, column in enumerate(pending):
            values = [row[position] for row in rows if row[position] is not None]
            if is_exhausted or len(values) >= n_values:
                samples[column] = values[:n_values]
            else:
                early_key = None


def count_unparsed_dates(table: DataFrame, formats: dict[str, str]) -> dict[str, int]:
    """Count the non-null values in each column that cannot be parsed with its date format."""
    if not formats:
        return {}
    df, aliases = alias_by_position(table)
    agg_exprs = (
        f"count({aliases[name]}) - count({parse_date(aliases[name], fmt)})"
        for name, fmt in formats.items()
    )
    return dict(zip(formats, df.selectExpr(*agg_exprs).collect()[0]))


def _finite_or_null(column: str) -> str:
    return f"if(abs(double({column})) < double('inf'), double({column}), NULL)"


def _unpivot_numeric(table: DataFrame) -> DataFrame:
    """Unpivot a numeric table to one row per cell, with its column name, value and finite value (or null)."""
    df, aliases = alias_by_position(table)
    long_df = unpivot_array(
        df, [], f"array({', '.join(map(number, aliases.values()))})", table.columns
    )
    return long_df.withColumn("finite", F.expr(_finite_or_null("value")))


def describe_numbers(
    table: DataFrame, missing_limit: float = DEFAULTS.missing_limit
) -> DataFrame:
    """Compute counts and the mean and variance of finite values per numeric column, for batch or streaming input."""
    return (
        _unpivot_numeric(table)
        .groupBy("name")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(*) - count(value) AS n_missing"),
            F.expr("count(value) - count(finite) AS n_infinite"),
            (F.expr("(count(*) - count(value)) / count(*)") > missing_limit).alias(
                "is_sparse"
            ),
            F.expr("avg(finite) AS mean"),
            F.expr("var_samp(finite) AS variance"),
        )
    )


def approx_medians(table: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute the count and approximate median of each numeric column's finite values in one scan."""
    df, aliases = alias_by_position(table)
    agg_exprs = (
        f"struct(count({value}) AS n_values, {approx_quantile(value, MEDIAN, rank_error)} AS approx_median)"
        for value in map(_finite_or_null, aliases.values())
    )
    summary_df = df.selectExpr(f"array({', '.join(agg_exprs)}) AS columns")
    return unpivot_array(summary_df, [], "columns", table.columns).select(
        "name", "value.*"
    )
