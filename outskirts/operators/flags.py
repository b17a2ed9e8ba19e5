"""Anomaly flagging using a score cutoff derived from the contamination rate (the expected fraction of anomalies)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from outskirts.functions.columns import double
from outskirts.operators.forest import SCORE
from outskirts.operators.quantiles import approx_quantile, exact_quantiles
from outskirts.settings import DEFAULTS

FLAG = "is_anomaly"


def cutoff_quantile(contamination: float) -> Fraction:
    """Return the cutoff quantile as an exact Fraction, since floating-point error in 1 - 0.05 would shift it."""
    return 1 - Fraction(str(contamination))


def is_above_cutoff(cutoff: float | None, score_col: str = SCORE) -> Column:
    """Return 1 for scores strictly above the cutoff, so tied scores always get the same flag."""
    return (col(score_col) > lit(cutoff).cast("double")).cast("int")


@dataclass(frozen=True)
class Flagged:
    """Scored rows and their cutoff, which is None if there are no rows."""

    scored: DataFrame
    cutoff: float | None

    @property
    def rows(self) -> DataFrame:
        cutoff = lit(self.cutoff).cast("double")
        return self.scored.select(
            "*", cutoff.alias("cutoff"), is_above_cutoff(self.cutoff).alias(FLAG)
        )

    @property
    def anomalies(self) -> DataFrame:
        return self.rows.filter(col(SCORE) > col("cutoff"))

    @property
    def others(self) -> DataFrame:
        return self.rows.filter(col(SCORE) <= col("cutoff"))


def flag_anomalies(
    scored: DataFrame,
    contamination: float = DEFAULTS.contamination,
    n_rows: int | None = None,
) -> Flagged:
    """Flag rows above the exact cutoff. ``scored`` is scanned several times, so it should be materialized."""
    n_rows = scored.count() if n_rows is None else n_rows
    return Flagged(
        scored,
        *exact_quantiles(scored, [(SCORE, cutoff_quantile(contamination))], n_rows),
    )


def approx_flag_anomalies(
    scored: DataFrame,
    contamination: float = DEFAULTS.contamination,
    rank_error: float = 0.001,
) -> Flagged:
    """Flag rows using a single-pass approximate cutoff that misclassifies at most ``rank_error`` of the rows."""
    (cutoff,) = scored.selectExpr(
        approx_quantile(SCORE, cutoff_quantile(contamination), rank_error)
    ).collect()[0]
    return Flagged(scored, cutoff)


def sweep_contamination(
    scored: DataFrame, contaminations: Sequence[float], group_col: str
) -> DataFrame:
    """For each contamination rate, compute the exact cutoff and count the rows and non-null groups it flags."""
    cutoffs = exact_quantiles(
        scored,
        [(SCORE, cutoff_quantile(rate)) for rate in contaminations],
        scored.count(),
    )
    cutoff_exprs = [
        "double(NULL)" if cutoff is None else double(cutoff) for cutoff in cutoffs
    ]
    group_counts = (
        scored.filter(f"{SCORE} > array_min(array({', '.join(cutoff_exprs)}))")
        .groupBy(col(group_col).alias("group_key"))
        .agg(
            *(
                expr(f"count_if({SCORE} > {cutoff_expr}) AS n{k}")
                for k, cutoff_expr in enumerate(cutoff_exprs)
            )
        )
    )
    result_exprs = (
        f"""struct({double(rate)} AS contamination, {cutoff_expr} AS cutoff, coalesce(sum(n{k}), 0) AS n_flagged,
                   count_if(n{k} > 0 AND group_key IS NOT NULL) AS n_groups)"""
        for k, (rate, cutoff_expr) in enumerate(zip(contaminations, cutoff_exprs))
    )
    return group_counts.selectExpr(
        f"array({', '.join(result_exprs)}) AS results"
    ).selectExpr("inline(results)")
