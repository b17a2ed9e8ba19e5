"""Evaluation of anomaly scores and flags against ground-truth labels from manually reviewed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, max_by

from outskirts.functions.columns import double, create_small_dataframe
from outskirts.operators.flags import FLAG, Flagged
from outskirts.operators.forest import SCORE
from outskirts.operators.partitioning import with_prefix_sums
from outskirts.storage import materialize

LABEL = "is_fault"
# Expects one row per distinct score. Each positive (fault) counts 1 per lower-scoring negative and 0.5 per tie.
_ROC_AUC = "try_divide(sum(n_faults * (sound_below + n_sound / 2)), double(sum(n_faults)) * sum(n_sound))"


def get_latest_labels(reviews: DataFrame, key: str, order: str) -> DataFrame:
    """Return the latest non-null ``is_fault`` label for each key, according to ``order``."""
    return (
        reviews.filter(f"{LABEL} IS NOT NULL")
        .groupBy(key)
        .agg(max_by(LABEL, order).alias(LABEL))
    )


def join_labels(df: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key and inner join the labels. Duplicates are dropped map-side, so they cannot skew the join."""
    return df.dropDuplicates([key]).join(labels, key)


def _count_labels_by_score(labelled: DataFrame, *group_cols: str) -> DataFrame:
    return labelled.groupBy(*group_cols, SCORE).agg(
        expr(f"count_if({LABEL}) AS n_faults"),
        expr(f"count_if(NOT {LABEL}) AS n_sound"),
    )


def ranking_metrics(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_reviewed`` and exact ``roc_auc`` per group, using prefix sums instead of pairwise comparisons."""
    ranked = with_prefix_sums(
        _count_labels_by_score(labelled, *by),
        [SCORE],
        {"sound_below": "n_sound"},
        by=by,
    )
    return ranked.groupBy(*by).agg(
        expr("sum(n_faults + n_sound) AS n_reviewed"), expr(f"{_ROC_AUC} AS roc_auc")
    )


def detection_metrics(flagged: Flagged, labels: DataFrame, key: str) -> DataFrame:
    """Return one row with counts, precision, recall and ROC AUC. Metrics with a zero denominator are null."""
    labelled = join_labels(flagged.rows.select(key, SCORE, FLAG), labels, key)
    ranked = with_prefix_sums(
        _count_labels_by_score(labelled, FLAG), [SCORE], {"sound_below": "n_sound"}
    )
    counts = ranked.selectExpr(
        "coalesce(sum(n_faults + n_sound), 0) AS n_reviewed",
        "coalesce(sum(n_faults), 0) AS n_faults",
        f"coalesce(sum({FLAG} * (n_faults + n_sound)), 0) AS n_flagged",
        f"coalesce(sum({FLAG} * n_faults), 0) AS n_hits",
        f"{_ROC_AUC} AS roc_auc",
    )
    return counts.selectExpr(
        "* EXCEPT (roc_auc)",
        "try_divide(n_hits, n_flagged) AS flag_precision",
        "try_divide(n_hits, n_faults) AS flag_recall",
        "roc_auc",
    )


def learn_cutoff(scored: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Return the cutoff that maximizes F1 against the labels, and the fraction of all rows it flags.

    Candidates are 0 and every labelled score; ties go to the highest. The result is empty if no label is positive.
    """
    spark = scored.sparkSession
    zero_cutoff = create_small_dataframe(
        spark, [(0.0, 0, 0)], f"{SCORE} double, n_faults bigint, n_sound bigint"
    )
    candidates = materialize(
        _count_labels_by_score(
            join_labels(scored.select(key, SCORE), labels, key)
        ).union(zero_cutoff)
    )
    n_positive, n_negative = candidates.selectExpr(
        "sum(n_faults)", "sum(n_sound)"
    ).collect()[0]
    if not n_positive:
        return create_small_dataframe(
            spark, [], "cutoff double, f1 double, contamination double"
        )

    ranked = with_prefix_sums(
        candidates, [SCORE], {"faults_below": "n_faults", "sound_below": "n_sound"}
    )
    confusion_counts = ranked.selectExpr(
        SCORE,
        f"{n_positive} - faults_below - n_faults AS hits",
        f"{n_negative} - sound_below - n_sound AS false_alarms",
    )
    best_f1_expr = (
        f"max(struct(2 * hits / (hits + false_alarms + {n_positive}), {SCORE}))"
    )
    f1, cutoff = confusion_counts.selectExpr(best_f1_expr).collect()[0][0]
    return scored.selectExpr(
        f"{double(cutoff)} AS cutoff",
        f"{double(f1)} AS f1",
        f"count_if({SCORE} > {double(cutoff)}) / count(*) AS contamination",
    )
