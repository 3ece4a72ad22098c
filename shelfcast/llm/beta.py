"""Vectorized quantile function for the beta distribution."""

from __future__ import annotations

import math
from itertools import count

import numpy as np

BISECTION_ITERATIONS = 40
TOLERANCE = 1e-12


def beta_quantile(probability: float, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the inverse CDF of each Beta(a, b) at `probability` by bisection."""
    log_gamma = np.vectorize(math.lgamma, otypes=[float])
    log_beta = log_gamma(a) + log_gamma(b) - log_gamma(a + b)
    quantile = np.full(len(a), 0.5)
    for step in 0.5 ** np.arange(2, BISECTION_ITERATIONS + 2):
        quantile += np.where(
            _beta_cdf(quantile, a, b, log_beta) < probability, step, -step
        )
    return quantile


def _beta_cdf(
    x: np.ndarray, a: np.ndarray, b: np.ndarray, log_beta: np.ndarray
) -> np.ndarray:
    """Compute the regularized incomplete beta function.

    Uses whichever tail the continued fraction converges on.
    """
    use_upper_tail = x > (a + 1) / (a + b + 2)
    x, a, b = np.where(use_upper_tail, [1 - x, b, a], [x, a, b])
    tail = np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta) / (
        a * _continued_fraction(x, a, b)
    )
    return np.where(use_upper_tail, 1 - tail, tail)


def _continued_fraction(x: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Evaluate Abramowitz and Stegun formula 26.5.8 using Lentz's method.

    Converged elements are excluded from later iterations.
    """
    result, active_indices, c, d = np.ones(len(x)), np.arange(len(x)), 1.0, 0.0
    for term in count(1):
        if not len(active_indices):
            return result
        m = term // 2
        factor = -(a + m) * (a + b + m) if term % 2 else m * (b - m)
        numerator = factor * x / ((a + term - 1) * (a + term))
        c, d = 1 + numerator / c, 1 / (1 + numerator * d)
        result[active_indices] *= c * d
        unconverged = np.abs(c * d - 1) > TOLERANCE
        active_indices, x, a, b, c, d = (
            v[unconverged] for v in (active_indices, x, a, b, c, d)
        )
