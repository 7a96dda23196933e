"""Penalised least squares, vectorised over a batch of series.

Each series is decomposed into additive components by minimising the squared residuals plus a
difference penalty on each component. The normal equations are banded, so the cost is linear in
the number of quarters, and every NumPy operation runs over all series in the batch.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class Penalty(NamedTuple):
    """A filter kernel whose squared output is penalised, with a scalar or per-series strength."""

    kernel: Sequence[float]
    strength: float | np.ndarray


class Fit(NamedTuple):
    """Fitted `components` of shape (component, series, quarter) and the `deviance` per series.

    The deviance is minus twice the log-likelihood, up to a constant; lower is better.
    """

    components: np.ndarray
    deviance: np.ndarray


def observed_span(values: np.ndarray) -> np.ndarray:
    """Return a mask of the quarters from each series' first observation to its last, inclusive."""
    is_observed = ~np.isnan(values)
    return (is_observed.cumsum(axis=1) > 0) & (
        is_observed[:, ::-1].cumsum(axis=1)[:, ::-1] > 0
    )


def fit_components(
    values: np.ndarray, penalties: Sequence[Penalty], weights: float | np.ndarray = 1.0
) -> Fit:
    """Fit one component per penalty to each row of `values`, where NaN marks a missing value.

    The first penalty's kernel must sum to zero, because its component includes the series level.
    """
    in_span = observed_span(values).T
    is_observed = ~np.isnan(values)
    level = np.nanmean(values, axis=1, keepdims=True)
    target = np.nan_to_num(values - level).T
    weights = (is_observed * weights).T
    (n_quarters, n_series), n_components = target.shape, len(penalties)

    # Unknowns are ordered by quarter, then component; band[t, c, k] is on the k-th superdiagonal.
    bandwidth = n_components * max(len(kernel) - 1 for kernel, _ in penalties) + 1
    band = np.zeros((n_quarters, n_components, bandwidth, n_series))
    log_prior = 0
    for c, (kernel, strength) in enumerate(penalties):
        band[:, c, : n_components - c] = weights[:, None]
        band[:, c, 0] += ~in_span
        window_mask = in_span[: 1 - len(kernel)] & in_span[len(kernel) - 1 :]
        log_prior += window_mask.sum(axis=0) * np.log(strength)
        for i, j in zip(*np.triu_indices(len(kernel))):
            band[i : i + len(window_mask), c, n_components * (j - i)] += (
                window_mask * strength * kernel[i] * kernel[j]
            )

    solution, log_determinant = _solve_banded(
        band.reshape(n_quarters * n_components, bandwidth, n_series),
        np.repeat(weights * target, n_components, axis=0),
    )
    components = solution.reshape(n_quarters, n_components, n_series)
    penalised_rss = (weights * target * (target - components.sum(axis=1))).sum(axis=0)
    dof = is_observed.sum(axis=1) - sum(len(kernel) - 1 for kernel, _ in penalties)
    deviance = (
        dof * np.log(np.maximum(penalised_rss, 1e-300)) + log_determinant - log_prior
    )

    components[:, 0] += level.T
    return Fit(np.where(in_span.T, components.transpose(1, 2, 0), np.nan), deviance)


def _solve_banded(band: np.ndarray, rhs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve positive definite banded systems, batched on the last axis, by Gaussian elimination."""
    size, bandwidth, _ = band.shape
    band = np.pad(band, [(0, bandwidth), (0, 0), (0, 0)])
    x = np.pad(rhs, [(0, bandwidth), (0, 0)])
    for i in range(size):
        multipliers = band[i, 1:] / band[i, 0]
        x[i + 1 : i + bandwidth] -= multipliers * x[i]
        for k in range(1, bandwidth):
            band[i + k, : bandwidth - k] -= multipliers[k - 1] * band[i, k:]
    for i in reversed(range(size)):
        x[i] = (x[i] - (band[i, 1:] * x[i + 1 : i + bandwidth]).sum(axis=0)) / band[
            i, 0
        ]
    return x[:size], np.log(band[:size, 0]).sum(axis=0)
