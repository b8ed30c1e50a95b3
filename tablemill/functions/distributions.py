"""Tail probabilities for significance tests. They are evaluated per coefficient or pair, never per row.

The F and t tails both use the regularised incomplete beta function, computed with the continued fraction of
DiDonato and Morris (ACM TOMS 18, 1992), which stays accurate at trillions of degrees of freedom.
"""

import math
from itertools import count

import numpy as np

MIN_PROBABILITY = 1e-300

FloatOrArray = float | np.ndarray


def f_survival(
    f: FloatOrArray, numerator_df: FloatOrArray, denominator_df: FloatOrArray
) -> FloatOrArray:
    """Return the probability that an F-distributed variable exceeds ``f``. Accepts scalars or arrays."""
    f, a, b = np.broadcast_arrays(
        np.asarray(f, float), denominator_df / 2, numerator_df / 2
    )
    with np.errstate(over="ignore", divide="ignore"):
        odds = b * f / a
        above_one = (f > 1) & np.isfinite(odds)
        at_most_one = (0 < f) & (f <= 1) & np.isfinite(1 / odds)
    tail = np.where(f > 1, 0.0, 1.0)
    tail[above_one] = _beta_lower_tail(a[above_one], b[above_one], odds[above_one])
    tail[at_most_one] = 1 - _beta_lower_tail(
        b[at_most_one], a[at_most_one], 1 / odds[at_most_one]
    )
    tail[tail < MIN_PROBABILITY] = 0
    return tail if tail.ndim else float(tail)


def t_two_sided_p_value(t: FloatOrArray, df: FloatOrArray) -> FloatOrArray:
    """Return the two-sided p-value of ``t`` under Student's t-distribution."""
    return f_survival(t * t, 1, df)


def t_critical(alpha: float, df: float) -> float:
    """Return the positive two-sided critical t-value at significance level ``alpha``."""
    check_alpha(alpha)
    low, high = 0.0, 1.0
    while t_two_sided_p_value(high, df) > alpha:
        low, high = high, 2 * high
    while high - low > math.ulp(high):
        grid = np.linspace(low, high, 257)
        low_idx = int(np.count_nonzero(t_two_sided_p_value(grid[1:-1], df) > alpha))
        low, high = grid[low_idx : low_idx + 2].tolist()
    return high


def check_alpha(alpha: float) -> None:
    """Raise ``ValueError`` unless the significance level is strictly between 0 and 1."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, not {alpha}")


def _beta_lower_tail(a: np.ndarray, b: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Compute P(Beta(a, b) < x) at ``x = 1 / (1 + odds)``, for x at or below the distribution's mean."""
    shapes, inverse = np.unique(a + 1j * b, return_inverse=True)
    log_betas = np.array([_log_beta(shape.real, shape.imag) for shape in shapes])[
        inverse
    ]
    result = np.exp(-a * np.log1p(odds) - b * np.log1p(1 / odds) - log_betas)

    x, y = 1 / (1 + odds), odds / (1 + odds)
    offset = a * y - b * x + 1
    lentz_c, lentz_d, active_idx = (
        a * offset / (a + 1),
        np.zeros(len(a)),
        np.arange(len(a)),
    )
    result /= lentz_c
    for m in count(1):
        if not len(active_idx):
            return result
        divisor = a + 2 * m - 1
        shared_term = m * (b - m) * x / divisor
        numerator = (a + m - 1) * (a + b + m - 1) * shared_term * x / divisor
        denominator = m + shared_term + (a + m) * (offset + m * (1 + y)) / (divisor + 2)
        lentz_d = 1 / (denominator + numerator * lentz_d)
        lentz_c = denominator + numerator / lentz_c
        result[active_idx] /= lentz_c * lentz_d
        unconverged = np.abs(lentz_c * lentz_d - 1) > 1e-15
        active_idx, a, b, x, y = (
            values[unconverged] for values in (active_idx, a, b, x, y)
        )
        offset = offset[unconverged]
        lentz_c = lentz_c[unconverged]
        lentz_d = lentz_d[unconverged]


def _log_beta(a: float, b: float) -> float:
    """Compute log B(a, b), using Stirling's series for large arguments to avoid catastrophic cancellation."""
    small, large = sorted((a, b))
    if large < 1e4:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    total = a + b
    log_gamma_ratio = (large - 0.5) * math.log1p(small / large) + small * (
        math.log(total) - 1
    )
    return math.lgamma(small) - log_gamma_ratio + small / (12 * large * total)
