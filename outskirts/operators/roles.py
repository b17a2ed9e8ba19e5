"""Infer the role of each column, which determines how it is encoded as numeric features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from outskirts.functions.columns import (
    array_of,
    alias_by_position,
    number,
    select_columns,
    unpivot_array,
)
from outskirts.operators.categories import CategoryCounts
from outskirts.operators.profile import (
    ColumnProfile,
    detect_date_layouts,
    profile_columns,
)
from outskirts.operators.selection import SPARSE
from outskirts.settings import DEFAULTS, Settings

BOOLEAN = "boolean"
NUMERIC = "numeric"
DATE = "date"
UNSUPPORTED = "unsupported"
_TEXT = "text"


@dataclass(frozen=True)
class ColumnRoles:
    """Column roles in table order, with the profiles, date formats and category counts that the encoders reuse."""

    n_rows: int
    roles: dict[str, str]
    profiles: dict[str, ColumnProfile]
    layouts: dict[str, str]
    categories: CategoryCounts


def _role_by_type(profile: ColumnProfile, settings: Settings) -> str:
    if profile.is_sparse(settings.missing_limit):
        return SPARSE
    if profile.is_flag:
        return BOOLEAN
    if isinstance(profile.data_type, NumericType):
        return NUMERIC
    if isinstance(profile.data_type, (DateType, TimestampType, TimestampNTZType)):
        return DATE
    return _TEXT if isinstance(profile.data_type, StringType) else UNSUPPORTED


def assign_roles(
    table: DataFrame,
    settings: Settings = DEFAULTS,
    key: str | None = None,
    columns: Sequence[str] | None = None,
) -> ColumnRoles:
    """Classify ``columns`` (by default all except the key) as sparse, boolean, numeric, date, label or frequency.

    Date formats are detected from a string column's first values in ``key`` order, so detection needs a key.
    Array, map, struct and binary columns are unsupported: they pass through and produce no features.
    """
    if columns is None:
        columns = [name for name in table.columns if name != key]
    # Also profile an integer key so that date detection can locate the first rows.
    integer_key = key if dict(table.dtypes).get(key) in ("int", "bigint") else None
    profile_cols = [*columns, key] if integer_key and key not in columns else columns
    profiles = {
        profile.name: profile
        for profile in profile_columns(select_columns(table, profile_cols), integer_key)
    }
    n_rows = profiles[profile_cols[0]].n_rows if profiles else table.count()
    roles = {name: _role_by_type(profiles[name], settings) for name in columns}

    string_cols = [name for name, role in roles.items() if role == _TEXT]
    early_key = profiles[key].early_key if integer_key else None
    date_formats = (
        detect_date_layouts(table, string_cols, key, n_rows, settings, early_key)
        if key
        else {}
    )
    categories = CategoryCounts.of(
        table, [name for name in string_cols if name not in date_formats], profiles
    )
    for name in string_cols:
        roles[name] = (
            DATE
            if name in date_formats
            else categories.stats[name].encoder(settings.label_limit)
        )
    return ColumnRoles(n_rows, roles, profiles, date_formats, categories)


def drop_sparse_columns(
    table: DataFrame, settings: Settings = DEFAULTS
) -> tuple[DataFrame, list[ColumnProfile]]:
    """Return the table without its sparse columns, along with the profiles of all columns."""
    profiles = profile_columns(table)
    return (
        select_columns(
            table, [p.name for p in profiles if not p.is_sparse(settings.missing_limit)]
        ),
        profiles,
    )


def encode_booleans(
    table: DataFrame, key: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Encode boolean and 0/1 columns as 1, 0 or null, returning one row per key and column."""
    candidates = [
        f.name
        for f in table.schema
        if f.name != key and isinstance(f.dataType, (BooleanType, NumericType))
    ]
    flags = [
        p.name
        for p in profile_columns(select_columns(table, candidates))
        if _role_by_type(p, settings) == BOOLEAN
    ]
    df, aliases = alias_by_position(table)
    codes_df = unpivot_array(
        df,
        [aliases[key]],
        array_of((number(aliases[name]) for name in flags), "int"),
        flags,
    )
    return codes_df.drop("position").toDF(key, "column_name", "code")
