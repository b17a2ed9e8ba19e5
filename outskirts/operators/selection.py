"""Feature selection by variance threshold and pairwise correlation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from outskirts.operators.moments import Moments

SPARSE = "sparse"
LOW_VARIANCE = "low_variance"
CORRELATED = "correlated"
# Keep a feature whose statistic equals the threshold, allowing for floating-point summation error.
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class FeatureDecision:
    """A feature's drop reason, if any. ``partner`` is the first preceding feature it is highly correlated with."""

    feature: str
    variance: float | None
    reason: str | None
    max_correlation: float | None = None
    partner: str | None = None


def evaluate_features(
    names: Sequence[str],
    moments: Moments,
    variance_limit: float,
    correlation_limit: float,
) -> list[FeatureDecision]:
    """Return a keep-or-drop decision for each feature, in input order.

    Each feature is compared with every preceding feature that passed the variance check, including those
    that were themselves dropped as correlated.
    """
    correlation = np.nan_to_num(np.abs(moments.correlation))
    decisions, prior_indices = [], []
    for index, (name, variance) in enumerate(zip(names, moments.variance.tolist())):
        if variance < variance_limit * (1 - _TOLERANCE):
            decisions.append(FeatureDecision(name, variance, LOW_VARIANCE))
            continue
        prior_correlations = correlation[index, prior_indices]
        correlated = np.flatnonzero(prior_correlations > correlation_limit + _TOLERANCE)
        decisions.append(
            FeatureDecision(
                name,
                variance=None if np.isnan(variance) else variance,
                reason=CORRELATED if len(correlated) else None,
                max_correlation=(
                    float(prior_correlations.max()) if prior_indices else None
                ),
                partner=(
                    names[prior_indices[correlated[0]]] if len(correlated) else None
                ),
            )
        )
        prior_indices.append(index)
    return decisions
