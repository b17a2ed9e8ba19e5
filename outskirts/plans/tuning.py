"""Jobs that fit multiple forests to tune hyperparameters or assess the stability of anomaly flags."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from outskirts import storage
from outskirts.functions.columns import FEATURES, double, create_small_dataframe
from outskirts.functions.trees import features_per_tree
from outskirts.operators.evaluation import LABEL, ranking_metrics, join_labels
from outskirts.operators.flags import FLAG, flag_anomalies, cutoff_quantile
from outskirts.operators.forest import SCORE, Forest, fit_forest, fit_forests
from outskirts.operators.partitioning import repartition_if_small
from outskirts.operators.preparation import Prepared
from outskirts.operators.quantiles import exact_quantiles
from outskirts.session import run_concurrently
from outskirts.settings import DEFAULTS, Settings


@dataclass(frozen=True)
class SearchResult:
    """The result of a hyperparameter search: one row per trial, the selected forest and the underlying scores."""

    trials: DataFrame
    forest: Forest
    scores: DataFrame

    def save(self, path: str) -> None:
        spark = self.scores.sparkSession
        run_concurrently(
            spark,
            lambda: self.forest.save(spark, storage.join(path, "forest")),
            lambda: storage.save_table(self.scores, storage.join(path, "scores")),
        )


def grow_until_stable(
    prepared: Prepared,
    settings: Settings = DEFAULTS,
    key: str | None = None,
    initial_trees: int = 50,
    max_trees: int = 1600,
    tolerance: float = 0.01,
) -> SearchResult:
    """Double the tree count until the fraction of rows whose flag changes is at most ``tolerance``.

    Each row keeps a running sum of path lengths, so each iteration evaluates only the new trees.
    """
    n_rows = prepared.moments.n
    forest = None
    scored_df = None
    trials = []
    df = repartition_if_small(prepared.rows).selectExpr(
        "*", "0D AS length_sum", f"int(NULL) AS {FLAG}"
    )
    for round_no in count(1):
        n_existing = forest.n_trees if forest else 0
        n_trees = min(2 * n_existing or initial_trees, max_trees)
        new_trees = fit_forest(
            prepared.rows,
            prepared.names,
            n_rows,
            replace(settings, n_trees=n_trees),
            key,
            n_existing,
        )
        forest = forest.extended(new_trees) if forest else new_trees

        length_sum = col("length_sum") + new_trees.path_length() * new_trees.n_trees
        summed_df = df.select(
            *prepared.carry,
            FEATURES,
            length_sum.alias("length_sum"),
            col(FLAG).alias("was_anomaly"),
        )
        scored_df = _replace_checkpoint(
            scored_df,
            summed_df.withColumn(SCORE, forest.score_of(col("length_sum") / n_trees)),
        )
        flagged = flag_anomalies(scored_df, settings.contamination, n_rows)
        df = flagged.rows
        n_flagged, n_changed = df.selectExpr(
            f"sum({FLAG})", f"sum(abs({FLAG} - was_anomaly))"
        ).collect()[0]
        converged = n_changed is not None and n_changed / n_rows <= tolerance
        trials.append(
            (round_no, n_trees, flagged.cutoff, n_flagged, n_changed, converged)
        )
        if converged or n_trees == max_trees:
            schema = "round_no int, n_trees int, cutoff double, n_flagged bigint, n_changed bigint, converged boolean"
            result_df = df.select(*prepared.carry, SCORE, FLAG)
            return SearchResult(
                create_small_dataframe(df.sparkSession, trials, schema),
                forest,
                result_df,
            )


def refit_trimmed(
    prepared: Prepared,
    settings: Settings = DEFAULTS,
    key: str | None = None,
    max_rounds: int = 5,
    tolerance: float = 0.01,
) -> DataFrame:
    """Refit without the flagged rows until the flags converge, so that similar anomalies do not mask each other.

    Returns the passthrough columns, the final score and flag, ``in_fit`` (whether the row was eligible for
    sampling in the final fit) and ``n_rounds``.
    """
    n_rows = n_fit_rows = prepared.moments.n
    df = prepared.rows.selectExpr("*", "true AS in_fit")
    scored_df = None
    for round_no in count(1):
        forest = fit_forest(
            df.filter("in_fit"), prepared.names, n_fit_rows, settings, key
        )
        scored_df = _replace_checkpoint(
            scored_df, repartition_if_small(df).withColumn(SCORE, forest.score())
        )
        flagged_df = flag_anomalies(scored_df, settings.contamination, n_rows).rows
        count_exprs = f"count_if({FLAG} = 0)", f"count_if(in_fit != ({FLAG} = 0))"
        n_fit_rows, n_changed = flagged_df.selectExpr(*count_exprs).collect()[0]
        if round_no >= max_rounds or round_no > 1 and n_changed / n_rows <= tolerance:
            return flagged_df.select(
                *prepared.carry, SCORE, FLAG, "in_fit", lit(round_no).alias("n_rounds")
            )
        df = flagged_df.select(
            *prepared.carry, FEATURES, expr(f"{FLAG} = 0").alias("in_fit")
        )


def compare_seeds(
    prepared: Prepared,
    settings: Settings = DEFAULTS,
    key: str | None = None,
    n_seeds: int = 5,
) -> DataFrame:
    """Score each row with forests fitted using consecutive seeds, and count how many of them flag it."""
    variants = [replace(settings, seed=settings.seed + k) for k in range(n_seeds)]
    names = [f"score{k}" for k in range(n_seeds)]
    forests = fit_forests(
        prepared.rows, prepared.names, prepared.moments.n, variants, key
    )
    score_columns = (forest.score().alias(name) for forest, name in zip(forests, names))
    scored_df = storage.materialize(
        repartition_if_small(prepared.rows).select(*prepared.carry, *score_columns)
    )
    quantile = cutoff_quantile(settings.contamination)
    cutoffs = exact_quantiles(
        scored_df, [(name, quantile) for name in names], prepared.moments.n
    )
    return scored_df.selectExpr(
        *prepared.carry,
        f"array_min(array({', '.join(names)})) AS min_score",
        f"({' + '.join(names)}) / {n_seeds} AS mean_score",
        f"array_max(array({', '.join(names)})) AS max_score",
        f"{' + '.join(f'int({name} > {double(cutoff)})' for name, cutoff in zip(names, cutoffs))} AS n_votes",
        f"n_votes = {n_seeds} AS is_firm",
    )


def tune_forest(
    prepared: Prepared,
    labels_df: DataFrame,
    on: str,
    settings: Settings = DEFAULTS,
    tree_counts: Sequence[int] = (50, 100, 200),
    feature_shares: Sequence[float] = (0.25, 0.5, 1.0),
) -> SearchResult:
    """Run a grid search over tree count and feature share, and select the forest with the highest ROC AUC.

    The forests are fitted on all rows without labels; only labeled rows, joined on the passthrough column ``on``,
    are scored. A smaller forest is a prefix of a larger one, so only one forest is fitted per feature share.
    Ties are broken by fewest trees, then by smallest feature share.
    """
    variants = [
        replace(settings, n_trees=max(tree_counts), feature_share=share)
        for share in feature_shares
    ]
    full_forests = dict(
        zip(
            feature_shares,
            fit_forests(prepared.rows, prepared.names, prepared.moments.n, variants),
        )
    )
    forests = {
        (size, share): full_forests[share].between(0, size)
        for size in tree_counts
        for share in feature_shares
    }

    labeled_df = repartition_if_small(join_labels(prepared.rows, labels_df, on))
    scored_df = labeled_df.withColumns(
        {f"score{k}": forest.score() for k, forest in enumerate(forests.values())}
    )
    stack_args = ", ".join(
        f"{n_trees}, {double(share)}, score{k}"
        for k, (n_trees, share) in enumerate(forests)
    )
    unpivot_expr = (
        f"stack({len(forests)}, {stack_args}) AS (n_trees, feature_share, {SCORE})"
    )
    trial_scores_df = storage.materialize(scored_df.selectExpr(on, LABEL, unpivot_expr))

    metrics = dict.fromkeys(forests, (0, None))
    metrics.update(
        {
            row[:2]: row[2:]
            for row in ranking_metrics(
                trial_scores_df, ["n_trees", "feature_share"]
            ).collect()
        }
    )
    best = min(metrics, key=lambda params: (-(metrics[params][1] or 0), params))
    trials_df = create_small_dataframe(
        trial_scores_df.sparkSession,
        (
            (
                *params,
                features_per_tree(len(prepared.names), params[1]),
                *metrics[params],
                params == best,
            )
            for params in forests
        ),
        "n_trees int, feature_share double, tree_features int, n_reviewed bigint, roc_auc double, is_best boolean",
    )
    return SearchResult(trials_df, forests[best], trial_scores_df)


def _replace_checkpoint(previous_df: DataFrame | None, df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to truncate its lineage, then release the previous iteration's checkpoint."""
    checkpoint_df = storage.materialize(df)
    storage.discard(previous_df)
    return checkpoint_df
