"""Fitted models that can be saved and applied to new data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from outskirts import storage
from outskirts.errors import InputError
from outskirts.functions.columns import FEATURES, alias_by_position, double, number
from outskirts.operators.explain import EXPLANATION_COLUMNS, explain
from outskirts.operators.flags import FLAG, Flagged, flag_anomalies
from outskirts.operators.forest import SCORE, Forest, fit_forest
from outskirts.operators.partitioning import estimate_source_bytes, repartition_if_small
from outskirts.operators.preparation import Preparation, Prepared
from outskirts.operators.projection import PrincipalAxes, compute_principal_axes
from outskirts.session import run_concurrently
from outskirts.settings import DEFAULTS, MAX_MODEL_BYTES, Settings

_ADDED_COLUMNS = (FEATURES, SCORE, "cutoff", FLAG, *EXPLANATION_COLUMNS, "pc1", "pc2")


@dataclass(frozen=True)
class AnomalyModel:
    """Preprocessing, forest, cutoff and PCA axes, all fitted on the same training data."""

    preparation: Preparation
    forest: Forest
    cutoff: float
    axes: PrincipalAxes

    def transform(
        self, df: DataFrame, carry: Sequence[str] = (), explain_all: bool = False
    ) -> DataFrame:
        """Score, flag, explain and project rows. Nothing is refitted, so each row is processed independently."""
        _check_passthrough_columns(carry)
        prepared_df = self.preparation.transform(df, carry).rows
        flagged_df = Flagged(
            prepared_df.withColumn(SCORE, self.forest.score()), self.cutoff
        ).rows
        return self.axes.project(
            explain(
                flagged_df, self.forest, None if explain_all else flagged_df[FLAG] == 1
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, overwriting any existing one. It cannot be loaded until all components are written."""
        storage.write_json(spark, storage.join(path, "model.json"), {})
        save_detector(spark, self.preparation, self.forest, path)
        self.seal(spark, path)

    def seal(self, spark: SparkSession, path: str) -> None:
        """Write the metadata that commits a model whose preprocessing and forest are already saved at ``path``."""
        metadata = {
            "cutoff": self.cutoff,
            "loadings": self.axes.loadings.tolist(),
            "ratios": self.axes.ratios,
        }
        storage.write_json(spark, storage.join(path, "model.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AnomalyModel:
        metadata = storage.read_json(spark, storage.join(path, "model.json"))
        if not metadata:
            raise FileNotFoundError(f"no complete model at {path}")
        preparation, forest = load_detector(spark, path)
        moments = preparation.moments
        axes = PrincipalAxes(
            moments.mean,
            moments.scale,
            np.array(metadata["loadings"]),
            tuple(metadata["ratios"]),
        )
        return cls(preparation, forest, metadata["cutoff"], axes)


def save_detector(
    spark: SparkSession, preparation: Preparation, forest: Forest, path: str
) -> None:
    run_concurrently(
        spark,
        lambda: preparation.save(spark, storage.join(path, "preparation")),
        lambda: forest.save(spark, storage.join(path, "forest")),
    )


def load_detector(spark: SparkSession, path: str) -> tuple[Preparation, Forest]:
    return Preparation.load(spark, storage.join(path, "preparation")), Forest.load(
        spark, storage.join(path, "forest")
    )


def fit_model(
    prepared: Prepared,
    settings: Settings = DEFAULTS,
    key: str | None = None,
    keep_features: bool = True,
) -> tuple[AnomalyModel, Flagged]:
    """Fit a model on prepared rows, and return it with those rows scored and flagged.

    ``keep_features`` is only needed if the rows will be explained or projected onto the PCA axes.
    """
    _check_passthrough_columns(prepared.carry)
    n_rows = prepared.moments.n
    forest = fit_forest(prepared.rows, prepared.names, n_rows, settings, key)
    scored_df = repartition_if_small(prepared.rows).withColumn(SCORE, forest.score())
    scored_df = storage.materialize(
        scored_df if keep_features else scored_df.drop(FEATURES)
    )
    flagged = flag_anomalies(scored_df, settings.contamination, n_rows)
    return (
        AnomalyModel(
            prepared.preparation,
            forest,
            flagged.cutoff,
            compute_principal_axes(prepared.moments),
        ),
        flagged,
    )


@dataclass(frozen=True)
class ModelInputs:
    """The numeric input columns of an externally trained model, with a fill value for each."""

    names: list[str]
    fill_values: list[float]

    @classmethod
    def from_table(cls, features_df: DataFrame) -> ModelInputs:
        """Build the inputs from a DataFrame with the columns feature, feature_no and fill_value."""
        feature_rows = sorted(
            _check_model_size(features_df).collect(), key=lambda row: row["feature_no"]
        )
        return cls(
            [row["feature"] for row in feature_rows],
            [row["fill_value"] for row in feature_rows],
        )

    def prepare(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Return the passthrough columns and ``features``, imputing nulls and NaNs with the fill values."""
        _check_passthrough_columns(carry, own=(FEATURES, SCORE))
        aliased_df, aliases = alias_by_position(df)
        fill_pairs = zip(self.names, self.fill_values)
        imputed = (
            f"coalesce({number(aliases[name])}, {double(fill_value)})"
            for name, fill_value in fill_pairs
        )
        return aliased_df.selectExpr(
            *(aliases[name] for name in carry), f"array({', '.join(imputed)})"
        ).toDF(*carry, FEATURES)


@dataclass(frozen=True)
class ImportedForest:
    """A forest trained externally on numeric columns, with a fill value for each column."""

    forest: Forest
    fill_values: list[float]

    @classmethod
    def from_tables(cls, features_df: DataFrame, nodes_df: DataFrame) -> ImportedForest:
        """Build the forest from a feature table (see ``ModelInputs.from_table``) and a node table."""
        inputs = ModelInputs.from_table(features_df)
        return cls(
            Forest.from_nodes(_check_model_size(nodes_df), inputs.names),
            inputs.fill_values,
        )

    def prepare(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        return ModelInputs(self.forest.features, self.fill_values).prepare(df, carry)

    def score(self, df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
        """Score a batch or streaming DataFrame, returning the passthrough columns, ``features`` and the score."""
        prepared_df = self.prepare(df, carry)
        return (
            prepared_df
            if prepared_df.isStreaming
            else repartition_if_small(prepared_df)
        ).withColumn(SCORE, self.forest.score())


def _check_model_size(model_df: DataFrame) -> DataFrame:
    if (n_bytes := estimate_source_bytes(model_df) or 0) > MAX_MODEL_BYTES:
        raise InputError(
            f"a table of {n_bytes} bytes is too large to be part of a model, which every task receives"
        )
    return model_df


def _check_passthrough_columns(
    carry: Sequence[str], own: Sequence[str] = _ADDED_COLUMNS
) -> None:
    if conflicting_columns := [name for name in carry if name.lower() in own]:
        raise ValueError(
            f"rename these carried columns, whose names the result needs: {conflicting_columns}"
        )
