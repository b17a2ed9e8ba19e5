"""Two-dimensional projection using principal component analysis (PCA).

The axes come from the d x d correlation matrix already computed during preparation, so fitting
needs no extra pass over the data, and projection uses only column arithmetic.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor

from outskirts.errors import InputError
from outskirts.functions.columns import FEATURES, double, create_small_dataframe, total
from outskirts.operators.flags import FLAG
from outskirts.operators.forest import SCORE
from outskirts.operators.moments import (
    Moments,
    merge_partial_moments,
    compute_batch_moments,
)
from outskirts.operators.partitioning import with_salt
from outskirts.settings import DEFAULTS

COMPONENTS = ("PC1", "PC2")
_LOADING_TIE_TOLERANCE = 1e-9
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PrincipalAxes:
    """Two unit-length principal axes of the standardized features, with their explained variance ratios."""

    mean: np.ndarray
    scale: np.ndarray
    loadings: np.ndarray
    ratios: tuple[float, float]

    def project(self, df: DataFrame, features_col: str = FEATURES) -> DataFrame:
        """Add the coordinates ``pc1`` and ``pc2``."""
        centred = [
            f"({features_col}[{k}] - {double(mean)})"
            for k, mean in enumerate(self.mean)
        ]
        pc1, pc2 = (
            total([f"{x} * {double(w)}" for x, w in zip(centred, axis / self.scale)])
            for axis in self.loadings
        )
        # Adding zero turns -0.0 into 0.0.
        return df.selectExpr("*", f"{pc1} + 0D AS pc1", f"{pc2} + 0D AS pc2")

    def explains_less_than(self, threshold: float) -> bool:
        return sum(self.ratios) < threshold - _TOLERANCE

    def variance_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark,
            zip(COMPONENTS, self.ratios, accumulate(self.ratios)),
            "component string, explained_variance_ratio double, cumulative_variance_ratio double",
        )

    def loading_table(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> DataFrame:
        return create_small_dataframe(
            spark,
            zip(feature_names, range(len(feature_names)), *self.loadings.tolist()),
            "feature string, feature_no int, pc1_loading double, pc2_loading double",
        )


def compute_principal_axes(moments: Moments) -> PrincipalAxes:
    """Compute the top two principal axes, each oriented so that its largest-magnitude loading is positive.

    PC2 is zero if there is only one feature.
    """
    n_features = len(moments.mean)
    if not n_features:
        raise InputError("a map needs at least one feature")
    correlation = np.nan_to_num(moments.correlation)
    np.fill_diagonal(correlation, moments.varies)
    eigenvalues, eigenvectors = np.linalg.eigh(correlation)
    loadings = np.zeros((2, n_features))
    ratios = [0.0, 0.0]
    for component in range(min(2, n_features)):
        axis = eigenvectors[:, -1 - component]
        max_loading_index = np.argmax(
            np.abs(axis) >= np.abs(axis).max() - _LOADING_TIE_TOLERANCE
        )
        loadings[component] = axis * np.sign(axis[max_loading_index])
        ratios[component] = float(
            max(eigenvalues[-1 - component], 0) / max(moments.varies.sum(), 1)
        )
    return PrincipalAxes(moments.mean, moments.scale, loadings, tuple(ratios))


def aggregate_to_grid(df: DataFrame, cell_size: float) -> DataFrame:
    """Aggregate projected, flagged rows into counts and score statistics per square grid cell."""
    cell_cols = floor(col("pc1") / cell_size).alias("cell_x"), floor(
        col("pc2") / cell_size
    ).alias("cell_y")
    return df.groupBy(*cell_cols).agg(
        count("*").alias("n_rows"),
        F.sum(FLAG).alias("n_anomalies"),
        avg(SCORE).alias("mean_score"),
        F.max(SCORE).alias("max_score"),
    )


def explained_variance_per_group(
    df: DataFrame,
    group: str,
    n_features: int,
    warning_limit: float = DEFAULTS.pca_warning_limit,
) -> DataFrame:
    """Compute the variance ratio explained by each group's top two components, using its non-constant features.

    Hot groups are salted to handle skew, and their partial moments are then merged.
    """
    key_type = df.schema[group].dataType.simpleString()
    df = df.select(col(group).alias("group_key"), FEATURES)

    def compute_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments = compute_batch_moments(batches, n_features).as_column()
        yield pa.record_batch(
            {
                "group_key": pa.repeat(key[0], 1),
                "part": pa.repeat(key[1], 1),
                "moments": moments,
            }
        )

    def compute_explained_variance(partials: pa.Table) -> pa.Table:
        moments = merge_partial_moments(partials, n_features)
        axes = compute_principal_axes(moments) if moments.varies.any() else None
        return pa.table(
            {
                "group_key": partials["group_key"][:1],
                "n_rows": [moments.n],
                "n_features": pa.array([moments.varies.sum()], pa.int32()),
                "cumulative_variance_ratio": pa.array(
                    [axes and min(sum(axes.ratios), 1.0)], pa.float64()
                ),
                "pca_warning": [bool(axes and axes.explains_less_than(warning_limit))],
            }
        )

    group_sizes_df = df.groupBy("group_key").agg(count("*").alias("n_rows"))
    metrics_schema = "n_rows bigint, n_features int, cumulative_variance_ratio double, pca_warning boolean"
    return (
        with_salt(df, "group_key", group_sizes_df)
        .groupBy("group_key", "_salt")
        .applyInArrow(
            compute_partials, f"group_key {key_type}, part int, moments array<double>"
        )
        .groupBy("group_key")
        .applyInArrow(
            compute_explained_variance, f"group_key {key_type}, {metrics_schema}"
        )
        .withColumnRenamed("group_key", group)
    )
