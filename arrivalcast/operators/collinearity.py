"""Detection of linearly dependent and highly correlated columns from their moments."""

from typing import NamedTuple

import numpy as np

from arrivalcast.operators.moments import Moments

# A column is linearly dependent if the preceding columns leave less than this fraction of its variance unexplained.
DEPENDENCE_TOLERANCE = 1e-8


class DependenceResult(NamedTuple):
    feature: str
    unexplained_share: float
    dependent: bool


class PruningDecision(NamedTuple):
    feature: str
    closest: str | None
    correlation: float | None
    kept: bool


def check_linear_dependence(
    moments: Moments, tolerance: float = DEPENDENCE_TOLERANCE
) -> list[DependenceResult]:
    """Return the fraction of each column's variance not explained by the preceding independent columns.

    Zero-variance columns also count as dependent. The covariance is singular if and only if any column is dependent.
    """
    residual = np.nan_to_num(moments.correlation)
    results = []
    for i, column in enumerate(moments.columns):
        unexplained_share = float(residual[i, i])
        if unexplained_share < tolerance:
            results.append(DependenceResult(column, 0.0, True))
        else:
            results.append(DependenceResult(column, unexplained_share, False))
            residual = residual - np.outer(residual[i], residual[i]) / unexplained_share
    return results


def prune_correlated(moments: Moments, threshold: float = 0.9) -> list[PruningDecision]:
    """Select columns in order, skipping any that is constant or correlates beyond ``threshold`` with a selected one."""
    correlation = moments.correlation
    selected_indices: list[int] = []
    decisions = []
    for i, column in enumerate(moments.columns):
        has_variance = not np.isnan(correlation[i, i])
        decision = PruningDecision(column, None, None, has_variance)
        if has_variance and selected_indices:
            # Treat correlations that differ only by rounding error as ties, and prefer the earlier column.
            closest_idx = selected_indices[
                np.abs(correlation[i, selected_indices]).round(12).argmax()
            ]
            top_corr = float(correlation[i, closest_idx])
            decision = PruningDecision(
                column,
                moments.columns[closest_idx],
                top_corr,
                abs(top_corr) <= threshold,
            )
        if decision.kept:
            selected_indices.append(i)
        decisions.append(decision)
    return decisions
