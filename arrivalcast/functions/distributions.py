"""Chi-square quantile function used to set outlier thresholds."""

import math


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute the chi-square inverse CDF for ``dof`` degrees of freedom by bisection."""
    if not 0 < probability < 1 or dof < 1:
        raise ValueError(
            "the probability must lie strictly between 0 and 1, and degrees must be positive"
        )
    low, high = 0.0, float(dof)
    while _upper_tail(high, dof) > 1 - probability:
        low, high = high, 2 * high
    while high - low > 1e-13 * high:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if _upper_tail(mid, dof) > 1 - probability else (low, mid)
        )
    return high


def _upper_tail(x: float, dof: int) -> float:
    """Compute P(X > x), which is a finite sum for integer degrees of freedom (Abramowitz and Stegun, 26.4)."""
    half_x, is_odd = x / 2, dof % 2
    powers = (i + is_odd / 2 for i in range(dof // 2))
    series = sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )
    return series + (math.erfc(math.sqrt(half_x)) if is_odd else 0.0)
