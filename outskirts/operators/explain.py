"""Anomaly explanations: Shapley values, top contributing features and aggregate summaries.

A negative value means the feature shortened the row's path length, making the row more anomalous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count,
    desc,
    expr,
    row_number,
    try_divide,
    when,
)

from outskirts.functions.columns import (
    FEATURES,
    double,
    double_array,
    name_at,
    aggregate_by_feature,
    create_small_dataframe,
    unpivot_array,
    to_matrix,
)
from outskirts.functions.shapley import base_value, shapley_values
from outskirts.operators.flags import FLAG, Flagged
from outskirts.operators.forest import SCORE, Forest
from outskirts.operators.moments import Moments
from outskirts.operators.partitioning import estimate_task_count
from outskirts.operators.sampling import draw_pools
from outskirts.settings import DEFAULTS

SHAP = "shap_values"
EXPLANATION_COLUMNS = {
    SHAP: "array<double>",
    "top_feature_no": "int",
    "top_feature": "string",
    "top_shap_value": "double",
}
# Differences below this are floating-point noise and are treated as ties.
TIE_TOLERANCE = 1e-11
_FIRST_SAMPLE = 4_000
_GATHERED_ROWS = 30_000
_GATHERED_CELLS = 4_000_000
_GATHERED_BATCHES = 100


def shap_array(forest: Forest, features: Column | str = FEATURES) -> Column:
    """Return an array column of per-feature Shapley values. Null feature vectors are skipped and produce null."""
    trees = forest.trees
    n_features = len(forest.features)

    @arrow_udf("array<double>")
    def shapley(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for buffer in _buffer_batches(
            batches, min(_GATHERED_ROWS, _GATHERED_CELLS // n_features)
        ):
            values = shapley_values(
                trees, to_matrix(pa.chunked_array(buffer), n_features)
            ).reshape(-1)
            for batch in buffer:
                offsets = np.append(
                    0, np.cumsum(np.asarray(batch.is_valid())) * n_features
                ).astype(np.int32)
                yield pa.ListArray.from_arrays(
                    offsets, values[: offsets[-1]], mask=batch.is_null()
                )
                values = values[offsets[-1] :]

    return shapley(features)


def _buffer_batches(
    batches: Iterator[pa.Array], target_rows: int
) -> Iterator[list[pa.Array]]:
    """Buffer batches until there are enough non-null rows to amortize building the per-tree lookup tables."""
    buffer, n_non_null = [], 0
    for batch in batches:
        buffer.append(batch)
        n_non_null += len(batch) - batch.null_count
        if n_non_null >= target_rows or len(buffer) == _GATHERED_BATCHES:
            yield buffer
            buffer, n_non_null = [], 0
    if buffer:
        yield buffer


def explain(df: DataFrame, forest: Forest, where: Column | None = None) -> DataFrame:
    """Add Shapley values and the top feature by absolute value; ties go to the first feature.

    Rows that do not match ``where`` get nulls. This is a map-only transformation, so it also works on streams.
    """
    features = col(FEATURES) if where is None else when(where, col(FEATURES))
    max_abs_shap = f"abs(greatest(array_max({SHAP}), -array_min({SHAP})))"
    top_index = f"int(array_position(transform({SHAP}, v -> abs(v) >= top_shap_value - {double(TIE_TOLERANCE)}), true)) - 1"
    return (
        df.withColumn(SHAP, shap_array(forest, features))
        .withColumn("top_shap_value", expr(max_abs_shap))
        .withColumn("top_feature_no", expr(top_index))
        .withColumn("top_feature", name_at(forest.features, "top_feature_no"))
    )


def repartition_and_explain(
    subset_df: DataFrame, forest: Forest, share: float = DEFAULTS.contamination
) -> DataFrame:
    """Repartition and explain a subset that makes up about ``share`` of a table.

    Anomalies cluster in a few files and are expensive to explain, so repartitioning avoids task skew.
    """
    return explain(subset_df.repartition(estimate_task_count(subset_df, share)), forest)


def explain_distinct_anomalies(flagged: Flagged, forest: Forest, key: str) -> DataFrame:
    """Explain one anomaly per key. Duplicates are dropped map-side first, so hot keys cannot skew the shuffle."""
    return repartition_and_explain(flagged.anomalies.dropDuplicates([key]), forest)


def with_null_explanations(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*",
        *(
            f"cast(NULL AS {sql_type}) AS {name}"
            for name, sql_type in EXPLANATION_COLUMNS.items()
        ),
    )


def explain_anomalies(flagged: Flagged, forest: Forest) -> DataFrame:
    """Return all rows, with explanations for flagged rows. No key is required, and unflagged rows are not shuffled."""
    return repartition_and_explain(flagged.anomalies, forest).unionByName(
        with_null_explanations(flagged.others)
    )


def unpivot_shap_values(
    explained: DataFrame, forest: Forest, id_cols: list[str]
) -> DataFrame:
    """Unpivot to one row per explained row and feature. A row's values plus ``base_value`` sum to its path length."""
    return unpivot_array(explained, id_cols, SHAP, forest.features).selectExpr(
        *id_cols,
        "name AS feature",
        "value AS shap_value",
        f"{double(base_value(forest.trees))} AS base_value",
    )


def feature_importance(flagged: Flagged, forest: Forest) -> DataFrame:
    """Compute each feature's mean contribution over all rows and over anomalies, and how often it ranks first."""
    explained = explain(flagged.rows, forest)
    exploded = explained.selectExpr(
        FLAG, "top_feature_no", f"posexplode_outer({SHAP}) AS (feature_no, shap)"
    )
    agg_exprs = {
        "mean_abs_shap": "avg(abs(shap))",
        "flagged_mean_abs_shap": f"avg(abs(shap)) FILTER (WHERE {FLAG} = 1)",
        "flagged_mean_shap": f"avg(shap) FILTER (WHERE {FLAG} = 1)",
        "n_top": "count_if(feature_no = top_feature_no)",
    }
    return aggregate_by_feature(exploded, forest.features, agg_exprs)


def feature_dependence(
    df: DataFrame, forest: Forest, moments: Moments, bin_width: float = 0.5
) -> DataFrame:
    """Bin each feature by z-score and compute the mean feature value and mean Shapley value per bin.

    Bin k (the ``band`` column) starts ``k * bin_width`` standard deviations from the feature's mean.
    """
    exploded = explain(df, forest).selectExpr(
        f"posexplode(arrays_zip({FEATURES}, {SHAP})) AS (feature_no, cell)"
    )
    z = f"(cell.{FEATURES} - {double_array(moments.mean)}[feature_no]) / {double_array(moments.scale)}[feature_no]"
    bins = exploded.groupBy(
        "feature_no", expr(f"floor({z} / {double(bin_width)})").alias("band")
    ).agg(
        count("*").alias("n_rows"),
        avg(f"cell.{FEATURES}").alias("mean_value"),
        avg(f"cell.{SHAP}").alias("mean_shap"),
    )
    return bins.select(
        name_at(forest.features, "feature_no").alias("feature"), *bins.columns[1:]
    )


def approx_feature_importance(
    df: DataFrame, forest: Forest, tolerance: float = 0.05, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Estimate and rank each feature's mean absolute Shapley value from a reproducible sample.

    The sample grows until four standard errors of every estimate are at most ``tolerance`` times the largest
    estimate, so the sample size depends on the variance of the values rather than the size of the table.
    """
    n_rows, sample_size = df.count(), _FIRST_SAMPLE
    means = np.zeros(len(forest.features))
    while n_rows:
        means, std_errors = _estimate_means(df, forest, n_rows, sample_size, seed)
        if (
            sample_size >= n_rows
            or len(means)
            and 4 * std_errors.max() <= tolerance * means.max()
        ):
            break
        sample_size *= 4
    ranking = enumerate(np.argsort(-means, kind="stable"), start=1)
    return create_small_dataframe(
        df.sparkSession,
        ((forest.features[k], float(means[k]), rank, n_rows) for rank, k in ranking),
        "feature string, mean_abs_shap double, place int, n_rows bigint",
    )


def _estimate_means(
    df: DataFrame, forest: Forest, n_rows: int, sample_size: int, seed: int
):
    """Estimate means and standard errors, weighting each sampled row by duplicate count / inclusion probability."""
    inclusion_prob = (
        "1D"
        if sample_size >= n_rows
        else f"-expm1(n_copies * {double(math.log1p(-sample_size / n_rows))})"
    )
    pool = draw_pools(df, n_rows, min(1.0, sample_size / n_rows), [seed], key=None)
    sample = pool.selectExpr(FEATURES, "n_copies", f"{inclusion_prob} AS chance")
    exploded = repartition_and_explain(sample, forest, share=0).selectExpr(
        "n_copies / chance AS w",
        "(1 - chance) * w * w AS u",
        f"posexplode_outer({SHAP}) AS (feature_no, shap)",
    )
    mean = "(sum(w * abs(shap)) / sum(w))"
    squared_deviations = f"sum(u * shap * shap) - 2 * {mean} * sum(u * abs(shap)) + {mean} * {mean} * sum(u)"
    std_error = f"sqrt(greatest({squared_deviations}, 0)) / sum(w)"
    estimates = sorted(
        exploded.groupBy("feature_no").agg(expr(mean), expr(std_error)).collect()
    )
    return np.array([row[1] for row in estimates]), np.array(
        [row[2] for row in estimates]
    )


def top_anomalies_per_group(
    flagged: Flagged, forest: Forest, group_col: str, key: str, top_n: int
) -> DataFrame:
    """Explain each group's ``top_n`` highest-scoring anomalies, deduplicated by key, with their rank in ``place``.

    Spark pushes the limit down into each map task, so even a large group shuffles only a few rows.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(desc(SCORE), key))
    ranked = flagged.anomalies.dropDuplicates([key]).withColumn("place", rank)
    return repartition_and_explain(ranked.filter(f"place <= {top_n}"), forest, share=0)


def count_reasons_per_group(
    flagged: Flagged, forest: Forest, group_col: str
) -> DataFrame:
    """Count anomalies per group and top feature, also as fractions of the group's anomalies and of its rows."""
    counts = (
        explain_anomalies(flagged, forest)
        .groupBy(group_col, "top_feature")
        .agg(
            count("*").alias("n_rows"),
            F.sum(FLAG).alias("n_anomalies"),
            avg(SCORE).alias("mean_score"),
        )
    )
    # Window partitions are small: after aggregation, each group has at most one row per feature.
    group_window = Window.partitionBy(group_col)
    shares = counts.withColumns(
        {
            "share_of_anomalies": try_divide(
                "n_anomalies", F.sum("n_anomalies").over(group_window)
            ),
            "share_of_rows": col("n_anomalies") / F.sum("n_rows").over(group_window),
        }
    )
    return shares.filter("n_anomalies > 0").drop("n_rows")
