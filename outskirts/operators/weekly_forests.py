"""Fit an isolation forest per calendar week and use it to score the following week.

Weeks are few and large, so unlike other groups their rows are not shuffled by group key. Only each week's
sample is shuffled, and the forests are broadcast in batches of a bounded number of weeks.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    date_add,
    date_sub,
    expr,
    isnull,
    weekday,
)

from outskirts.functions.columns import FEATURES, create_small_dataframe, to_matrix
from outskirts.functions.trees import (
    NODE_SLOTS,
    PathLengthEvaluator,
    Trees,
    average_path_length,
)
from outskirts.operators import partitioning
from outskirts.operators.flags import FLAG, cutoff_quantile
from outskirts.operators.forest import SCORE
from outskirts.operators.group_forests import (
    grow_group_trees,
    sample_size,
    with_sampling_draws,
)
from outskirts.operators.quantiles import exact_quantiles
from outskirts.settings import DEFAULTS, TREE_BYTES, Settings
from outskirts.storage import materialize

_TREES_SCHEMA = (
    "model date, feature array<int>, threshold array<double>, size array<int>"
)


def score_by_previous_week(
    df: DataFrame,
    key: str,
    time_column: str,
    n_features: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score and flag each row using the previous calendar week's forest and cutoff. ``key`` must be unique.

    Returns key, week_start, n_fit_rows, anomaly_score, cutoff and is_anomaly. The last three are null
    if the previous week had fewer than two rows.
    """
    week_start = date_sub(col(time_column).cast("date"), weekday(time_column))
    weekly_df = df.select(
        col(key).alias("row_key"), FEATURES, week_start.alias("model")
    )
    weekly_df = materialize(
        weekly_df.withColumn("judge", date_sub("model", 7)).sortWithinPartitions(
            "model"
        )
    )
    # Safe to collect: there is only one row per calendar week.
    row_counts = dict(
        weekly_df.filter("model IS NOT NULL").groupBy("model").count().collect()
    )
    training_weeks = sorted(week for week, n_rows in row_counts.items() if n_rows >= 2)

    unscored_df = weekly_df.filter(isnull("judge") | ~col("judge").isin(training_weeks))
    score_dfs, cutoffs = [
        unscored_df.selectExpr("row_key", "judge", f"double(NULL) AS {SCORE}")
    ], {}
    for weeks in batched(
        training_weeks,
        max(1, partitioning.BROADCAST_BYTES // (settings.n_trees * TREE_BYTES)),
    ):
        forests = _fit_forests(
            weekly_df, {week: row_counts[week] for week in weeks}, n_features, settings
        )
        batch_df = partitioning.repartition_if_small(
            weekly_df.filter(col("model").isin(*weeks) | col("judge").isin(*weeks))
        )
        train_score, score = _build_score_columns(
            batch_df, forests, n_features, ["model", "judge"]
        )
        scored_df = materialize(
            batch_df.select(
                "row_key",
                "model",
                "judge",
                train_score.alias("own"),
                score.alias(SCORE),
            )
        )
        quantile_specs = [
            (
                f"if(model = DATE '{week}', own, NULL)",
                cutoff_quantile(settings.contamination),
            )
            for week in weeks
        ]
        cutoffs |= zip(
            weeks, exact_quantiles(scored_df, quantile_specs, scored_df.count())
        )
        score_dfs.append(
            scored_df.filter(col("judge").isin(*weeks)).select(
                "row_key", "judge", SCORE
            )
        )

    cutoff_rows = (
        (week, n_rows, cutoffs.get(week)) for week, n_rows in row_counts.items()
    )
    cutoffs_df = create_small_dataframe(
        df.sparkSession, cutoff_rows, "judge date, n_fit_rows bigint, cutoff double"
    )
    return (
        reduce(DataFrame.union, score_dfs)
        .join(broadcast(cutoffs_df), "judge", "left")
        .select(
            col("row_key").alias(key),
            date_add("judge", 7).alias("week_start"),
            expr("coalesce(n_fit_rows, 0) AS n_fit_rows"),
            SCORE,
            "cutoff",
            expr(f"int({SCORE} > cutoff)").alias(FLAG),
        )
    )


def _fit_forests(
    weekly_df: DataFrame,
    row_counts: dict[date, int],
    n_features: int,
    settings: Settings,
) -> pa.Table:
    """Fit a forest for each week and return one row per week with its flattened tree arrays."""

    def fit_week(sample: pa.Table) -> pa.Table:
        trees = grow_group_trees(
            sample, sample["n_rows"][0].as_py(), n_features, settings
        )
        return pa.table(
            {
                "model": sample["model"][:1],
                **{name: [a.ravel()] for name, a in trees._asdict().items()},
            }
        )

    counts_df = create_small_dataframe(
        weekly_df.sparkSession, row_counts.items(), "model date, n_rows bigint"
    )
    joined_df = weekly_df.join(broadcast(counts_df), "model")
    samples_df = with_sampling_draws(joined_df, settings).filter(
        col("draw") * col("n_rows") < sample_size(settings)
    )
    return (
        samples_df.repartition(len(row_counts), "model")
        .groupBy("model")
        .applyInArrow(fit_week, _TREES_SCHEMA)
        .toArrow()
    )


def _build_score_columns(
    df: DataFrame, forests: pa.Table, n_features: int, week_columns: Sequence[str]
) -> list[Column]:
    """Build a score column per week column using that week's forest; NaN if the week is not in ``forests``."""
    broadcast_forests = df.sparkSession.sparkContext.broadcast(forests)

    @arrow_udf("double")
    def score_by_week(vectors: pa.Array, weeks: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors, n_features)
        scores = np.full(len(weeks), np.nan)
        forest_indices = (
            pc.index_in(weeks, broadcast_forests.value["model"])
            .fill_null(-1)
            .to_numpy()
        )
        for index in np.unique(forest_indices[forest_indices >= 0]):
            arrays = (
                broadcast_forests.value[name][index].values.to_numpy()
                for name in Trees._fields
            )
            trees = Trees(*(array.reshape(-1, NODE_SLOTS) for array in arrays))
            path_lengths = PathLengthEvaluator(trees).mean_lengths(
                matrix[forest_indices == index]
            )
            scores[forest_indices == index] = np.exp2(
                -path_lengths / average_path_length(trees.size[0, 1])
            )
        return pa.array(scores)

    return [score_by_week(FEATURES, column) for column in week_columns]
