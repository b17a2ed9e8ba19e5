"""Use SHAP values to suggest which features to reset to their set points so that an anomaly scores as normal."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    lit,
    nullif,
    size,
    transform,
    try_element_at,
)

from outskirts.functions.columns import FEATURES, name_at, to_matrix
from outskirts.functions.trees import PathLengthEvaluator
from outskirts.operators.explain import SHAP, TIE_TOLERANCE
from outskirts.operators.forest import SCORE, Forest

# Python and the JVM may round a score differently, so search until the path length exceeds the cutoff by this margin.
_LENGTH_MARGIN = 1e-9


def suggest_repairs(
    explained_df: DataFrame,
    forest: Forest,
    set_points: Sequence[float],
    cutoff: float | None,
) -> DataFrame:
    """Reset each row's suspect features one at a time until its score is at most ``cutoff`` or none remain.

    A feature is suspect if it has a negative SHAP value and differs from its set point. Features are reset most
    negative first, with ties broken by feature index. Adds ``reset_features`` in that order, ``score_after`` (even
    if the score increased) and ``cleared``. This is a map-only operation, and rows are rescored only until cleared.
    """
    evaluator = PathLengthEvaluator(forest.trees)
    targets = np.array(set_points, float)
    length_cutoff = (
        np.inf if cutoff is None else forest.length_of(cutoff) + _LENGTH_MARGIN
    )

    @arrow_udf("array<struct<feature_no: int, path_length: double>>")
    def compute_reset_steps(vectors: pa.Array, shap: pa.Array) -> pa.Array:
        rows = to_matrix(vectors, len(targets))
        suspects = _rank_suspect_features(
            to_matrix(shap, len(targets)), rows != targets
        )
        lengths = _path_lengths_after_resets(
            evaluator, rows, suspects, targets, length_cutoff
        )
        is_applied = ~np.isnan(lengths)
        steps = pa.StructArray.from_arrays(
            [suspects[is_applied], lengths[is_applied]], ["feature_no", "path_length"]
        )
        return pa.ListArray.from_arrays(
            np.append(0, is_applied.sum(1).cumsum()).astype(np.int32), steps
        )

    cutoff_col = lit(cutoff).cast("double")
    cleared_by_step = transform(
        "_steps", lambda step: forest.score_of(step["path_length"]) <= cutoff_col
    )
    n_resets = coalesce(
        nullif(array_position(cleared_by_step, True), lit(0)), size("_steps")
    ).cast("int")
    last_length = try_element_at("_steps.path_length", lit(-1))
    return (
        explained_df.withColumn("_steps", compute_reset_steps(FEATURES, SHAP))
        .withColumn("_steps", F.slice("_steps", 1, n_resets))
        .withColumn(
            "reset_features",
            transform("_steps.feature_no", lambda k: name_at(forest.features, k)),
        )
        .withColumn("score_after", coalesce(forest.score_of(last_length), SCORE))
        .withColumn("cleared", coalesce(col("score_after") <= cutoff_col, lit(False)))
        .drop("_steps")
    )


def _rank_suspect_features(shap: np.ndarray, is_off_target: np.ndarray) -> np.ndarray:
    """Return each row's suspect feature indices in reset order, padded with -1."""
    suspect_shap = np.where(is_off_target & (shap < -TIE_TOLERANCE), shap, 0.0)
    order = np.argsort(suspect_shap, axis=1)
    sorted_shap = np.take_along_axis(suspect_shap, order, 1)
    dense_rank = (np.diff(sorted_shap, prepend=-np.inf) > TIE_TOLERANCE).cumsum(1)
    order = np.take_along_axis(order, np.lexsort((order, dense_rank)), 1)
    return np.where(sorted_shap < 0, order, -1).astype(np.int32)


def _path_lengths_after_resets(
    evaluator: PathLengthEvaluator,
    rows: np.ndarray,
    suspects: np.ndarray,
    targets: np.ndarray,
    length_cutoff: float,
) -> np.ndarray:
    """Return each row's path length per reset, padded with NaN once it reaches ``length_cutoff`` or no resets remain."""
    rows, lengths, pending = (
        rows.copy(),
        np.full(rows.shape, np.nan),
        np.arange(len(rows)),
    )
    for step, feature_indices in enumerate(suspects.T):
        pending = pending[feature_indices[pending] >= 0]
        rows[pending, feature_indices[pending]] = targets[feature_indices[pending]]
        lengths[pending, step] = evaluator.mean_lengths(rows[pending])
        pending = pending[lengths[pending, step] < length_cutoff]
    return lengths
