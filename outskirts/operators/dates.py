"""Calendar feature extraction from date columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from outskirts.functions.columns import (
    array_of,
    alias_by_position,
    make_unique_names,
    name_at,
    text_columns,
)
from outskirts.functions.dates import DATE_PARTS, date_part, parse_date
from outskirts.functions.free_form_dates import (
    DAY_FIRST,
    MONTH_FIRST,
    YEAR_FIRST,
    is_date_candidate,
    day_first_vote,
    extract_outer_fields,
)
from outskirts.operators.partitioning import repartition_if_small


def as_timestamp(column: str, date_format: str | None) -> str:
    """Return SQL that parses a column as a timestamp using ``date_format``, or casts it if the format is None."""
    return (
        parse_date(f"string({column})", date_format)
        if date_format
        else f"try_cast({column} AS timestamp_ntz)"
    )


def expand_dates(df: DataFrame, formats: Mapping[str, str | None]) -> DataFrame:
    """Drop each column in ``formats`` and append its five calendar features. Invalid dates produce nulls."""
    aliased_df, aliases = alias_by_position(df)
    other_cols = [name for name in df.columns if name not in formats]
    parsed = aliased_df.withColumns(
        {
            aliases[name]: expr(as_timestamp(aliases[name], formats[name]))
            for name in formats
        }
    )
    parts = [(name, part) for name in formats for part in DATE_PARTS]
    features = (date_part(aliases[name], part) for name, part in parts)
    expanded = parsed.selectExpr(*(aliases[name] for name in other_cols), *features)
    return expanded.toDF(
        *other_cols,
        *make_unique_names((f"{name}_{part}" for name, part in parts), other_cols),
    )


def detect_free_form_dates(
    df: DataFrame, min_parse_rate: float = 0.8
) -> dict[str, str]:
    """Find string columns where more than ``min_parse_rate`` of the non-null values parse as free-form dates.

    Map each column to its inferred field order: month-first, day-first or year-first.
    """
    columns = text_columns(df)
    aliased_df, aliases = alias_by_position(df)
    text_array = array_of((aliases[name] for name in columns), "string")
    values = repartition_if_small(aliased_df).selectExpr(
        f"posexplode({text_array}) AS (column_no, value)"
    )
    # Dates repeat heavily, so parse each distinct value once. Strings that cannot be dates are grouped under null.
    counts = (
        values.filter("value IS NOT NULL")
        .groupBy(
            "column_no",
            expr(f"if({is_date_candidate('value')}, value, NULL)").alias("value"),
        )
        .agg(count("*").alias("n"))
    )
    first_field, last_field = extract_outer_fields("value")
    column_stats = counts.groupBy("column_no").agg(
        expr(f"sum(if({parse_date('value', MONTH_FIRST)} IS NULL, 0, n)) / sum(n)"),
        expr(f"sum(n * {day_first_vote('value')})"),
        expr(f"size(collect_set({first_field})) < size(collect_set({last_field}))"),
    )
    return {
        columns[column_no]: (
            YEAR_FIRST
            if is_year_first
            else DAY_FIRST if day_first_votes > 0 else MONTH_FIRST
        )
        for column_no, parse_rate, day_first_votes, is_year_first in sorted(
            column_stats.collect()
        )
        if parse_rate > min_parse_rate
    }


def unpivot_dates(
    df: DataFrame, id_cols: Sequence[str], formats: Mapping[str, str]
) -> DataFrame:
    """Unpivot to one row per input row and date column, with the raw string, parsed date and calendar features."""
    aliased_df, aliases = alias_by_position(df)
    dates = (
        f"struct({aliases[name]} AS text, {parse_date(aliases[name], formats[name])} AS time)"
        for name in formats
    )
    exploded = repartition_if_small(aliased_df).selectExpr(
        *(aliases[name] for name in id_cols),
        f"posexplode({array_of(dates, 'struct<text: string, time: timestamp_ntz>')}) AS (column_no, entry)",
    )
    return exploded.select(
        *(col(aliases[name]).alias(name) for name in id_cols),
        name_at(list(formats), "column_no").alias("column_name"),
        expr("entry.text AS date_text"),
        expr("date(entry.time) AS parsed_date"),
        *(expr(date_part("entry.time", part)).alias(part) for part in DATE_PARTS),
    )
