"""Convert a table with an arbitrary schema to a null-free array of numeric features.

The steps are: drop sparse columns, encode the rest by role, impute missing values with exact medians, and drop
low-variance and correlated features. The feature set depends on the data, so fitting runs Spark jobs; the fitted
``Preparation`` is then a lazy transformation that can be saved and applied to new data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from outskirts import storage
from outskirts.errors import InputError
from outskirts.functions.columns import (
    FEATURES,
    array_of,
    alias_by_position,
    double,
    double_array,
    make_unique_names,
    number,
    aggregate_by_feature,
    slot,
    create_small_dataframe,
    unpivot_array,
)
from outskirts.functions.dates import DATE_PARTS, date_part
from outskirts.operators.categories import FREQUENCY, LABEL, Codebook
from outskirts.operators.dates import as_timestamp
from outskirts.operators.moments import Moments, compute_feature_moments
from outskirts.operators.partitioning import is_underpartitioned, repartition_if_small
from outskirts.operators.quantiles import MEDIAN, exact_quantiles
from outskirts.operators.roles import BOOLEAN, DATE, NUMERIC, ColumnRoles, assign_roles
from outskirts.operators.selection import (
    CORRELATED,
    LOW_VARIANCE,
    SPARSE,
    FeatureDecision,
    evaluate_features,
)
from outskirts.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)

_MAX_SINGLE_CORE_CELLS = 3_000_000


@dataclass(frozen=True)
class Feature:
    """Definition of a feature derived from a source column. ``part`` and ``layout`` apply to dates only."""

    name: str
    column: str
    role: str
    part: str | None = None
    layout: str | None = None
    median: float | None = None

    def filled(self, expr: str) -> str:
        return (
            expr if self.median is None else f"coalesce({expr}, {double(self.median)})"
        )


@dataclass(frozen=True)
class Preparation:
    """Preprocessing state fitted on the training data. ``excluded`` lists the dropped names with their reasons."""

    features: list[Feature]
    moments: Moments
    codebook: Codebook
    excluded: list[tuple[str, str]]

    @property
    def names(self) -> list[str]:
        return [feature.name for feature in self.features]

    def exclusions(self, spark: SparkSession) -> DataFrame:
        indexed_rows = ((index, *entry) for index, entry in enumerate(self.excluded))
        return create_small_dataframe(
            spark, indexed_rows, "list_no int, column_name string, reason string"
        )

    def transform(self, table: DataFrame, carry: Sequence[str] = ()) -> Prepared:
        """Prepare new data without refitting. Columns are matched by name; missing columns are treated as null."""
        if any(
            feature.median is None
            for feature in self.features
            if feature.role != FREQUENCY
        ):
            raise ValueError(
                "fit the preparation with reusable=True to apply it to other rows"
            )
        return Prepared(
            self, *_encode(table, self.features, self.codebook, carry), list(carry)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        metadata = {
            "features": [asdict(feature) for feature in self.features],
            "excluded": self.excluded,
            "codes": self.codebook.save(storage.join(path, "codes")),
            "moments": self.moments.pack().tolist(),
        }
        storage.write_json(spark, storage.join(path, "preparation.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Preparation:
        metadata = storage.read_json(spark, storage.join(path, "preparation.json"))
        if metadata is None:
            raise FileNotFoundError(f"no complete preparation at {path}")
        features = [Feature(**feature) for feature in metadata["features"]]
        return cls(
            features,
            Moments.unpack(metadata["moments"], len(features)),
            Codebook.load(spark, storage.join(path, "codes"), metadata["codes"]),
            [(name, reason) for name, reason in metadata["excluded"]],
        )


@dataclass(frozen=True)
class Prepared:
    """Data encoded by a ``Preparation``, with array, wide and long views for downstream steps and reports.

    ``encoded`` starts with the passthrough columns; ``values`` names its feature columns, which are not yet imputed.
    """

    preparation: Preparation
    encoded: DataFrame
    values: list[str]
    carry: list[str]

    @property
    def names(self) -> list[str]:
        return self.preparation.names

    @property
    def moments(self) -> Moments:
        return self.preparation.moments

    @cached_property
    def rows(self) -> DataFrame:
        """The passthrough columns and ``features``, the array of imputed, unscaled values."""
        return self._beside_carried({FEATURES: array_of(self._filled(), "double")})

    def wide(self) -> DataFrame:
        """Return the passthrough columns and one imputed column per feature."""
        return self._beside_carried(dict(zip(self.names, self._filled())))

    def long(self) -> DataFrame:
        """Return one row per input row and feature, with its index, imputed value, missing indicator and z-score."""
        passthrough_cols = [slot(position) for position in range(len(self.carry))]
        medians = double_array(
            feature.median or 0 for feature in self.preparation.features
        )
        imputed = f"coalesce(value, {medians}[position])"
        output_exprs = {
            "feature": "name",
            "feature_no": "position",
            "feature_value": imputed,
            "was_missing": "value IS NULL",
            "z": f"({imputed} - {double_array(self.moments.mean)}[position]) / {double_array(self.moments.scale)}[position]",
        }
        long_df = unpivot_array(
            self.encoded, passthrough_cols, array_of(self.values, "double"), self.names
        )
        return long_df.selectExpr(*passthrough_cols, *output_exprs.values()).toDF(
            *self.carry, *output_exprs
        )

    def shift(self) -> DataFrame:
        """Measure per-feature drift from the training data, whose z-scores have mean 0 and standard deviation 1."""
        minimums = double_array(self.moments.minimum)
        maximums = double_array(self.moments.maximum)
        agg_exprs = {
            "mean_z": "avg(z)",
            "stddev_z": "stddev_pop(z)",
            "n_filled": "count_if(was_missing)",
            "n_outside": f"count_if(feature_value NOT BETWEEN {minimums}[feature_no] AND {maximums}[feature_no])",
        }
        return aggregate_by_feature(self.long(), self.names, agg_exprs)

    def judge(
        self, variance_limit: float, correlation_limit: float
    ) -> list[FeatureDecision]:
        return evaluate_features(
            self.names, self.moments, variance_limit, correlation_limit
        )

    def keep(self, decisions: Sequence[FeatureDecision]) -> Prepared:
        """Return the same rows without the features that ``decisions`` marks as dropped."""
        selected_indices = [
            position
            for position, decision in enumerate(decisions)
            if decision.reason is None
        ]
        features = [
            self.preparation.features[position] for position in selected_indices
        ]
        dropped = [
            (d.feature, reason)
            for reason in (LOW_VARIANCE, CORRELATED)
            for d in decisions
            if d.reason == reason
        ]
        preparation = Preparation(
            features,
            self.moments.select(selected_indices),
            self.preparation.codebook.only([feature.column for feature in features]),
            self.preparation.excluded + dropped,
        )
        return Prepared(
            preparation,
            self.encoded,
            [self.values[position] for position in selected_indices],
            self.carry,
        )

    def _filled(self) -> list[str]:
        return [
            feature.filled(column)
            for feature, column in zip(self.preparation.features, self.values)
        ]

    def _beside_carried(self, columns: dict[str, str]) -> DataFrame:
        passthrough_cols = map(slot, range(len(self.carry)))
        return self.encoded.selectExpr(*passthrough_cols, *columns.values()).toDF(
            *self.carry, *columns
        )


def prepare_features(
    table: DataFrame,
    settings: Settings = DEFAULTS,
    key: str | None = None,
    columns: Sequence[str] | None = None,
    carry: Sequence[str] = (),
    reusable: bool = False,
) -> Prepared:
    """Fit all preprocessing steps on a table and return the prepared data.

    Args:
        key: A column that identifies and orders the rows. It is passed through rather than used as a feature.
        columns: The candidate columns. Defaults to all except the key.
        carry: Additional columns to pass through unchanged.
        reusable: Also compute medians for features with no missing values, as required to transform new data.

    Raises:
        InputError: There are fewer than two rows or no usable features, so no model can be fitted.
    """
    prepared = select_features(table, settings, key, columns, carry, reusable)
    if (n_rows := prepared.moments.n) < 2:
        raise InputError(f"at least two rows are needed, found {n_rows}")
    excluded = (
        ", ".join(
            f"{name} ({reason})" for name, reason in prepared.preparation.excluded
        )
        or "nothing"
    )
    if not prepared.names:
        raise InputError(f"no usable feature is left; excluded: {excluded}")
    log.info(
        "Prepared %d features from %d rows; excluded: %s",
        len(prepared.names),
        n_rows,
        excluded,
    )
    return prepared


def select_features(
    table: DataFrame,
    settings: Settings = DEFAULTS,
    key: str | None = None,
    columns: Sequence[str] | None = None,
    carry: Sequence[str] = (),
    reusable: bool = False,
) -> Prepared:
    """Like ``prepare_features``, but with no minimum row or feature count, for feature selection reports."""
    roles = assign_roles(table, settings, key, columns)
    carry = [key, *carry] if key and key not in carry else carry
    candidates = encode_and_fill(
        table, roles, carry, reusable, skip_below=settings.variance_limit
    )
    return candidates.keep(
        candidates.judge(settings.variance_limit, settings.correlation_limit)
    )


def encode_and_fill(
    table: DataFrame,
    roles: ColumnRoles,
    carry: Sequence[str] = (),
    reusable: bool = False,
    skip_below: float = 0.0,
) -> Prepared:
    """Encode and impute all non-sparse columns and compute feature moments, without dropping any features.

    The variance of a frequency-encoded feature is known from its value counts. If it is clearly below ``skip_below``,
    as it is for near-unique identifiers, the feature is set to 0, which avoids the largest joins.
    """
    inf_cols = [
        name
        for name, role in roles.roles.items()
        if role != SPARSE and roles.profiles[name].n_infinite
    ]
    if inf_cols:
        raise InputError(f"infinite values in column {', '.join(inf_cols)}")

    encoders = {
        name: roles.roles[name]
        for name, stats in roles.categories.stats.items()
        if roles.roles[name] == LABEL
        or max(stats.frequency_variance, 0) >= 0.99 * skip_below
    }
    features = _list_features(roles)
    codebook = roles.categories.codebook(encoders)
    if _should_materialize(table, roles, codebook):
        encoded_df, value_cols = _encode(
            repartition_if_small(table), features, codebook, carry, fitted_rows=True
        )
        encoded_df = storage.materialize(encoded_df)
    else:
        encoded_df, value_cols = _encode(table, features, codebook, carry)

    impute_indices = [
        position
        for position, feature in enumerate(features)
        if _needs_median(feature, roles, reusable)
    ]
    medians = exact_quantiles(
        encoded_df,
        [(value_cols[position], MEDIAN) for position in impute_indices],
        roles.n_rows,
    )
    for position, median in zip(impute_indices, medians):
        features[position] = replace(features[position], median=median)

    imputed_array = array_of(
        (feature.filled(column) for feature, column in zip(features, value_cols)),
        "double",
    )
    moments = compute_feature_moments(
        encoded_df.selectExpr(f"{imputed_array} AS {FEATURES}"), len(features)
    )
    excluded = [(name, SPARSE) for name, role in roles.roles.items() if role == SPARSE]
    return Prepared(
        Preparation(features, moments, codebook, excluded),
        encoded_df,
        value_cols,
        list(carry),
    )


def _should_materialize(
    table: DataFrame, roles: ColumnRoles, codebook: Codebook
) -> bool:
    """Return whether to materialize the encoded rows for subsequent passes.

    This is worthwhile if encoding requires joins or date parsing, or if a large table has too few files
    to use all cores. Otherwise recomputing the encoding is cheaper than storing it.
    """
    if roles.layouts or not all(
        column.is_inlined for column in codebook.columns.values()
    ):
        return True
    return roles.n_rows * len(
        roles.roles
    ) > _MAX_SINGLE_CORE_CELLS and is_underpartitioned(table)


def _needs_median(feature: Feature, roles: ColumnRoles, reusable: bool) -> bool:
    if feature.role == FREQUENCY:
        return False
    if feature.role == LABEL:
        return reusable
    return (
        reusable
        or feature.layout is not None
        or roles.profiles[feature.column].n_missing > 0
    )


def _list_features(roles: ColumnRoles) -> list[Feature]:
    """Return the features in column order, with date-part features last."""
    single_feature_roles = (BOOLEAN, NUMERIC, LABEL, FREQUENCY)
    features = [
        Feature(column, column, role)
        for column, role in roles.roles.items()
        if role in single_feature_roles
    ]
    parts = [
        (column, part)
        for column, role in roles.roles.items()
        if role == DATE
        for part in DATE_PARTS
    ]
    names = make_unique_names(
        (f"{column}_{part}" for column, part in parts), roles.roles
    )
    for name, (column, part) in zip(names, parts):
        features.append(Feature(name, column, DATE, part, roles.layouts.get(column)))
    return features


def _encode(
    table: DataFrame,
    features: Sequence[Feature],
    codebook: Codebook,
    carry: Sequence[str],
    fitted_rows: bool = False,
) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame of passthrough columns and one nullable double per feature, plus the feature column names."""
    df, aliases = alias_by_position(table)
    sources = {
        feature.column: aliases.get(feature.column, "NULL") for feature in features
    }
    df, code_exprs = codebook.attach(
        df, {name: sources[name] for name in codebook.columns}, fitted_rows
    )

    formats = {
        feature.column: feature.layout for feature in features if feature.role == DATE
    }
    ts_cols = {name: f"_time{k}" for k, name in enumerate(formats)}
    df = df.selectExpr(
        "*",
        *(
            f"{as_timestamp(sources[name], formats[name])} AS {ts_cols[name]}"
            for name in ts_cols
        ),
    )

    def build_feature_expr(feature: Feature) -> str:
        if feature.role == DATE:
            return f"double({date_part(ts_cols[feature.column], feature.part)})"
        if feature.role in (LABEL, FREQUENCY):
            return code_exprs.get(feature.column, "0D")
        return number(sources[feature.column])

    select_exprs = [
        *(aliases.get(name, "NULL") for name in carry),
        *map(build_feature_expr, features),
    ]
    encoded_df = df.selectExpr(
        *(f"{expr} AS {slot(position)}" for position, expr in enumerate(select_exprs))
    )
    return encoded_df, encoded_df.columns[len(carry) :]
