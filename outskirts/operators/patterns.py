"""Sorting anomalies into a few recurring patterns, by k-means on their whole explanations.

A bounded sample, in which rare and distant profiles are favoured (Bachem, Lucic and Krause, 2018), only suggests
where to start. Lloyd's steps then run over all rows; each is one aggregation with a row per pattern and feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, expr, get, lit, sqrt

from outskirts.functions.centres import squared_distances, starting_centres
from outskirts.functions.columns import double, name_at, to_matrix
from outskirts.operators.explain import SHAP, TIE
from outskirts.operators.sampling import uniform
from outskirts.settings import DEFAULTS
from outskirts.storage import materialize, scratch_scope

_N_TRIES = 64
# The steps end when one saves less than this share of the sum of squared distances.
_MIN_SAVING = 1e-4
# Sums are taken in whole multiples of this unit, so that they do not depend on the order of the rows.
_UNIT = 2.0**-44


class _Division(NamedTuple):
    """The rows divided by their nearest ``anchors``, and what each non-empty part holds."""

    anchors: np.ndarray
    centres: np.ndarray
    sizes: list[int]
    first_keys: list
    cost: float


def find_patterns(
    explained: DataFrame,
    features: Sequence[str],
    key: str,
    n_patterns: int = 5,
    sample_size: int = 3_000,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Give each explained row's ``key`` a ``pattern_no``, the ``pattern_feature`` and its ``distance`` from the centre.

    A row's profile is its array of Shapley values. Equal profiles share a pattern, and no pattern is empty, so
    there are fewer than ``n_patterns`` if there are fewer profiles. Patterns count from 1, largest first, then by
    their lowest key. A centre is the mean of the pattern's profiles, and its largest absolute value names the pattern.
    The search starts from at most about ``sample_size`` profiles. Row order and partitioning change nothing.
    """
    if not 1 <= n_patterns <= sample_size / 30:
        raise ValueError(
            "n_patterns must be at least 1, and sample_size at least 30 times as much"
        )
    rows = materialize(explained.select(key, SHAP))
    if rows.isEmpty():
        nothing = (
            "int(NULL) AS pattern_no",
            "string(NULL) AS pattern_feature",
            "double(NULL) AS distance",
        )
        return rows.select(key, *map(expr, nothing))

    with scratch_scope():
        profiles = materialize(
            rows.groupBy(SHAP).agg(
                count("*").alias("n_rows"), F.min(key).alias("first_key")
            )
        )
        sample = _draw_profiles(profiles, len(features), sample_size, seed)
        division = _refine(
            profiles,
            starting_centres(
                *sample, n_patterns, _N_TRIES, np.random.default_rng(seed)
            ),
        )

    parts = range(len(division.sizes))
    ranking = sorted(
        parts, key=lambda part: (-division.sizes[part], division.first_keys[part])
    )
    names = [
        features[np.argmax(weights >= weights.max() - TIE)]
        for weights in np.abs(division.centres)
    ]
    return rows.select(
        key, _placement(division.anchors, division.centres).alias("_placed")
    ).select(
        key,
        get(lit([ranking.index(part) + 1 for part in parts]), "_placed.part").alias(
            "pattern_no"
        ),
        name_at(names, "_placed.part").alias("pattern_feature"),
        sqrt("_placed.squared_distance").alias("distance"),
    )


def _placement(anchors: np.ndarray, centres: np.ndarray) -> Column:
    """The ``part`` whose anchor is nearest to a profile, and the ``squared_distance`` to that part's centre."""

    @arrow_udf("struct<part: int, squared_distance: double>")
    def place(vectors: pa.Array) -> pa.Array:
        profiles = to_matrix(vectors, anchors.shape[1])
        parts = squared_distances(profiles, anchors).argmin(1).astype(np.int32)
        gaps = np.square(profiles - centres[parts]).sum(1)
        return pa.StructArray.from_arrays([parts, gaps], ["part", "squared_distance"])

    return place(SHAP)


def _divide(profiles: DataFrame, anchors: np.ndarray) -> _Division:
    """One pass over all profiles. The cost is that of the distances to the anchors."""

    def summed(value: str) -> Column:
        return (
            expr(
                f"double(sum(cast(bigint({value} / {double(_UNIT)}) AS decimal(19)) * n_rows))"
            )
            * _UNIT
        )

    cells = (
        profiles.withColumn("placed", _placement(anchors, anchors))
        .selectExpr(
            "placed.*",
            "n_rows",
            "first_key",
            f"posexplode({SHAP}) AS (feature_no, shap)",
        )
        .groupBy("part", "feature_no")
        .agg(
            (summed("shap") / F.sum("n_rows")).alias("mean"),
            summed("if(feature_no = 0, squared_distance, NULL)").alias("cost"),
            F.sum("n_rows").alias("size"),
            F.min("first_key").alias("first_key"),
        )
    )
    found = sorted(cells.collect())
    parts = found[:: anchors.shape[1]]
    centres = np.reshape([cell.mean for cell in found], (len(parts), -1))
    sizes = [part.size for part in parts]
    first_keys = [part.first_key for part in parts]
    return _Division(
        anchors, centres, sizes, first_keys, sum(part.cost for part in parts)
    )


def _draw_profiles(
    profiles: DataFrame, width: int, size: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Distinct profiles, and how many rows each stands for.

    A third of the sample is drawn evenly, a third by number of rows, and a third by squared distance from the mean.
    """
    whole = _divide(profiles, np.zeros((1, width)))
    (n_rows,), mean = whole.sizes, whole.centres
    # Each row's part of the cost was rounded down, which must not raise the chances.
    scatter = max(whole.cost - n_rows * np.square(mean).sum(), 0) + n_rows * TIE
    shares = f"1 / {profiles.count()} + n_rows / {n_rows} + n_rows * placed.squared_distance / {double(scatter)}"
    drawn = (
        profiles.withColumn("placed", _placement(mean, mean))
        .selectExpr(SHAP, "n_rows", f"least({size / 3}D * ({shares}), 1) AS chance")
        .withColumn("draw", expr(uniform(SHAP, f"{seed}L")))
        .filter("draw < chance")
        .selectExpr(SHAP, "n_rows / chance AS weight", "draw")
        .toArrow()
        .sort_by("draw")
    )
    return to_matrix(drawn[SHAP], width), drawn["weight"].to_numpy()


def _refine(profiles: DataFrame, anchors: np.ndarray) -> _Division:
    """Lloyd's steps, for as long as they pay and leave no part empty."""
    division = _divide(profiles, anchors)
    while (
        division.sizes @ np.square(division.centres - division.anchors).sum(1)
        > _MIN_SAVING * division.cost
    ):
        moved = _divide(profiles, division.centres)
        if len(moved.sizes) < len(division.sizes) or moved.cost >= division.cost:
            break
        division = moved
    return division
