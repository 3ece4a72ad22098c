"""Sufficient statistics, precomputed per series so that solver iterations never rescan its rows.

Their size depends only on the number of coefficients, so series of any length can be stacked
along the first axis and solved as one batch.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

Arrays = tuple[np.ndarray, ...]


class ModelForm(NamedTuple):
    """The solver functions for one way of combining trend and effects.

    `sums` computes the sufficient statistics of one series; the others take stacked statistics.
    `explained` returns the explained sum of squares for each fit's candidate coefficients.
    `equations` returns the normal equation terms J^T J and J^T r, where J is the curve's Jacobian
    and r the residuals.
    """

    sums: Callable[[np.ndarray, np.ndarray, np.ndarray], Arrays]
    explained: Callable[..., np.ndarray]
    equations: Callable[..., Arrays]


def _additive_sufficient_stats(
    trend_basis: np.ndarray, effect_basis: np.ndarray, values: np.ndarray
) -> Arrays:
    basis = np.hstack([trend_basis, effect_basis])
    return basis.T @ basis, values[None] @ basis


def _additive_explained_ss(
    candidates: np.ndarray, products: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    return (candidates * (2 * overlaps - candidates @ products)).sum(axis=2)


def _additive_normal_equations(
    coefficients: np.ndarray, products: np.ndarray, overlaps: np.ndarray
) -> Arrays:
    return products.copy(), (overlaps - coefficients[:, None] @ products)[:, 0]


def _multiplicative_sufficient_stats(
    trend_basis: np.ndarray, effect_basis: np.ndarray, values: np.ndarray
) -> Arrays:
    """Compute the sufficient statistics of one series for the multiplicative model.

    Wherever a trend column is nonzero, it and all earlier columns are linear in time, with the
    intercepts and slopes in `lines`. Its inner products with 1 and with time therefore determine
    its inner products with all of those columns. `moments` holds these two sums for each pair of
    effect columns, including a constant column.
    """
    trend_cols = trend_basis.T
    factor_cols = np.vstack([np.ones(len(values)), effect_basis.T.copy()])
    lines = np.array([trend_cols[:, -1], np.arange(len(trend_cols)) > 0])
    moment_basis = np.hstack(
        [trend_basis, trend_basis * (trend_cols[1] - trend_cols[1, -1])[:, None]]
    )
    moments = np.array(
        [(factor_cols * column) @ moment_basis for column in factor_cols]
    )
    return moments, lines, (factor_cols * values) @ trend_basis


def _multiplicative_explained_ss(
    candidates: np.ndarray, moments: np.ndarray, lines: np.ndarray, overlaps: np.ndarray
) -> np.ndarray:
    trend, factor, _, effect_gram = _multiplicative_terms(candidates, moments, lines)
    fitted_products = (effect_gram @ factor[..., None])[..., 0]
    return (factor * (2 * trend @ overlaps.swapaxes(1, 2) - fitted_products)).sum(
        axis=2
    )


def _multiplicative_normal_equations(
    coefficients: np.ndarray,
    moments: np.ndarray,
    lines: np.ndarray,
    overlaps: np.ndarray,
) -> Arrays:
    (n_fits, n_coefs), (_, n_factors, n_trend) = coefficients.shape, overlaps.shape
    trend, factor, cumulative_lines, effect_gram = _multiplicative_terms(
        coefficients[:, None], moments, lines
    )
    weighted_moments = (factor @ moments.reshape(n_fits, n_factors, -1)).reshape(
        n_fits, n_factors, -1
    )
    trend_gram_upper = lines.swapaxes(1, 2) @ (factor @ weighted_moments).reshape(
        n_fits, 2, n_trend
    )

    lower_mask = np.tri(n_trend, k=-1)
    split_moments = weighted_moments.reshape(n_fits, n_factors, 2, n_trend)
    suffix_sums = (
        (split_moments.reshape(n_fits, -1, n_trend) * trend) @ lower_mask
    ).reshape(split_moments.shape)
    cross_terms = split_moments * cumulative_lines + suffix_sums * lines[:, None]
    cross_gram = cross_terms[:, 1:, 0] + cross_terms[:, 1:, 1]

    products = np.empty((n_fits, n_coefs, n_coefs))
    products[:, :n_trend, :n_trend] = np.where(
        lower_mask > 0, trend_gram_upper.swapaxes(1, 2), trend_gram_upper
    )
    products[:, n_trend:, :n_trend], products[:, :n_trend, n_trend:] = (
        cross_gram,
        cross_gram.swapaxes(1, 2),
    )
    products[:, n_trend:, n_trend:] = effect_gram[:, 0, 1:, 1:]
    target_products = np.dstack(
        [factor @ overlaps, trend @ overlaps[:, 1:].swapaxes(1, 2)]
    )
    return products, (target_products - trend @ products[:, :n_trend])[:, 0]


def _multiplicative_terms(
    candidates: np.ndarray, moments: np.ndarray, lines: np.ndarray
) -> Arrays:
    """Return the coefficients of the trend and its multiplicative factor, and two derived terms.

    The derived terms are the cumulative intercept and slope up to each trend column, and the Gram
    matrix of the effect columns weighted by the squared trend.
    """
    (n_fits, n_factors, *_), n_trend = moments.shape, lines.shape[2]
    trend = candidates[..., :n_trend]
    factor = candidates[..., n_trend - 1 :].copy()
    factor[..., 0] = 1.0
    cumulative_lines = (weighted_lines := lines[:, None] * trend[:, :, None]).cumsum(
        axis=3
    )
    squared_trend = (
        trend[:, :, None] * (2 * cumulative_lines - weighted_lines)
    ).reshape(n_fits, -1, 2 * n_trend)
    effect_gram = squared_trend @ moments.reshape(n_fits, -1, 2 * n_trend).swapaxes(
        1, 2
    )
    return (
        trend,
        factor,
        cumulative_lines,
        effect_gram.reshape(n_fits, -1, n_factors, n_factors),
    )


MODEL_FORMS = {
    "additive": ModelForm(
        _additive_sufficient_stats, _additive_explained_ss, _additive_normal_equations
    ),
    "multiplicative": ModelForm(
        _multiplicative_sufficient_stats,
        _multiplicative_explained_ss,
        _multiplicative_normal_equations,
    ),
}
