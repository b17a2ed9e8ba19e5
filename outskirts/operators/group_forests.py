"""Fit a separate isolation forest and score cutoff per group, for any number and size of groups.

A forest is larger than a small group's data, so forests are never shuffled: each is trained in the task that
holds its rows. Groups too large for one task are split into chunks. The group's sample is replicated to every
chunk, and each trains an identical forest from it, which takes a few tens of milliseconds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr

from outskirts.functions.columns import FEATURES, double, to_matrix
from outskirts.functions.trees import (
    ROWS_PER_TREE,
    PathLengthEvaluator,
    Trees,
    average_path_length,
    draw_samples,
    grow_trees,
)
from outskirts.operators.flags import FLAG, cutoff_quantile
from outskirts.operators.forest import SCORE
from outskirts.operators.partitioning import join_lookup
from outskirts.operators.quantiles import group_quantiles, local_quantile
from outskirts.operators.sampling import oversample_size, uniform
from outskirts.settings import DEFAULTS, Settings
from outskirts.storage import materialize

CHUNK_ROWS = 200_000
# Hash table overhead per large group, excluding the key.
_ENTRY_BYTES = 96


def score_within_groups(
    df: DataFrame, key: str, group: str, width: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each row with a forest fitted on its own group. Null counts as a group; ``key`` must be unique.

    Returns key, group, n_fit_rows, anomaly_score, cutoff and is_anomaly. Single-row groups get a null score and flag 0.
    """
    members_df = df.select(
        col(key).alias("row_key"), col(group).alias("model"), FEATURES
    )
    return _fit_and_score(members_df, width, settings).select(
        col("row_key").alias(key),
        col("model").alias(group),
        "n_fit_rows",
        SCORE,
        "cutoff",
        expr(f"if({SCORE} > cutoff, 1, 0)").alias(FLAG),
    )


def with_sampling_draws(df: DataFrame, settings: Settings) -> DataFrame:
    """Add a per-group ``model_seed`` and a uniform ``draw`` per ``row_key`` that decides whether the row is sampled."""
    draw_expr = uniform("row_key", f"{settings.seed}L")
    return df.selectExpr(
        "*",
        f"{draw_expr} AS draw",
        "shiftrightunsigned(xxhash64(model), 1) AS model_seed",
    )


def sample_size(settings: Settings) -> float:
    return oversample_size(settings.n_trees * ROWS_PER_TREE)


def grow_group_trees(
    table: pa.Table, n_rows: int, width: int, settings: Settings
) -> Trees:
    """Train the trees for a group of ``n_rows`` rows. ``table`` may be any subset that includes all sampled rows."""
    sampled = table.filter(table["draw"].to_numpy() * n_rows < sample_size(settings))
    pool = to_matrix(sampled.sort_by("row_key")[FEATURES], width)
    rng = np.random.default_rng([settings.seed, table["model_seed"][0].as_py()])
    return grow_trees(
        pool,
        draw_samples(len(pool), n_rows, settings.n_trees, rng),
        settings.feature_share,
        rng,
    )[0]


def _fit_and_score(df: DataFrame, width: int, settings: Settings) -> DataFrame:
    """Fit a forest and cutoff for each ``model`` group and score its rows."""
    spark = df.sparkSession
    group_sizes_df = materialize(df.groupBy("model").agg(count("*").alias("n_rows")))
    large_groups_df = group_sizes_df.filter(f"n_rows > {CHUNK_ROWS}")
    n_rows, lookup_bytes = group_sizes_df.selectExpr(
        "coalesce(sum(n_rows), 0)",
        f"sum({_ENTRY_BYTES}L + coalesce(octet_length(string(model)), 0)) FILTER (WHERE n_rows > {CHUNK_ROWS})",
    ).collect()[0]

    df = with_sampling_draws(df, settings)
    if lookup_bytes:
        chunks_df = _split_into_chunks(
            join_lookup(df, large_groups_df, "model", lookup_bytes, large_groups_df),
            settings,
        )
    else:
        chunks_df = df.selectExpr(
            "*", "bigint(NULL) AS n_rows", "0 AS chunk", "true AS is_home"
        )

    key_type, model_type = (
        df.schema[name].dataType.simpleString() for name in ("row_key", "model")
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, 2 * n_rows // CHUNK_ROWS)
    # Assign a group's chunks to consecutive tasks; hash partitioning would put several in the same task.
    scored_df = (
        chunks_df.withColumn(
            "task", expr(f"int((model_seed % {n_tasks} + chunk) % {n_tasks})")
        )
        .repartitionById(n_tasks, "task")
        .groupBy("task", "model", "chunk")
        .applyInArrow(
            lambda chunk: _score_chunk(chunk, width, settings),
            f"row_key {key_type}, model {model_type}, n_fit_rows bigint, {SCORE} double, cutoff double",
        )
    )
    if not lookup_bytes:
        return scored_df

    scored_df = materialize(scored_df)
    missing_cutoff_df = scored_df.filter(f"cutoff IS NULL AND {SCORE} IS NOT NULL")
    cutoffs_df = group_quantiles(
        missing_cutoff_df,
        "model",
        SCORE,
        "n_fit_rows",
        cutoff_quantile(settings.contamination),
    )
    joined_df = join_lookup(
        scored_df,
        materialize(cutoffs_df.select("model", "quantile")),
        "model",
        lookup_bytes,
        large_groups_df,
    )
    return joined_df.withColumn("cutoff", coalesce("cutoff", "quantile")).drop(
        "quantile"
    )


def _split_into_chunks(df: DataFrame, settings: Settings) -> DataFrame:
    """Assign each row to one chunk for scoring, and replicate a large group's sampled rows to all of its chunks."""
    is_sampled = f"draw * n_rows < {double(sample_size(settings))}"
    return (
        df.selectExpr("*", f"coalesce(int(ceil(n_rows / {CHUNK_ROWS})), 1) AS n_chunks")
        .selectExpr("*", "pmod(hash(row_key), n_chunks) AS home")
        .selectExpr(
            "*",
            f"explode(if({is_sampled}, sequence(0, n_chunks - 1), array(home))) AS chunk",
        )
        .selectExpr("*", "chunk = home AS is_home")
        .drop("n_chunks", "home")
    )


def _score_chunk(chunk: pa.Table, width: int, settings: Settings) -> pa.Table:
    """Train the group's forest and score the rows assigned to this chunk. Also compute the cutoff for unsplit groups."""
    group_size = chunk["n_rows"][0].as_py()
    assigned = chunk.filter(chunk["is_home"])
    n_rows = group_size or len(chunk)
    scores = pa.nulls(len(assigned), pa.float64())
    cutoff = None
    if n_rows >= 2:
        trees = grow_group_trees(chunk, n_rows, width, settings)
        path_lengths = PathLengthEvaluator(trees).mean_lengths(
            to_matrix(assigned[FEATURES], width)
        )
        scores = np.exp2(-path_lengths / average_path_length(trees.size[0, 1]))
        if group_size is None:
            cutoff = local_quantile(scores, cutoff_quantile(settings.contamination))
    return pa.table(
        {
            "row_key": assigned["row_key"],
            "model": assigned["model"],
            "n_fit_rows": np.full(len(assigned), n_rows),
            SCORE: scores,
            "cutoff": pa.repeat(pa.scalar(cutoff, pa.float64()), len(assigned)),
        }
    )
