"""GARCH(1,1) per security, with the long-run variance fixed at the mean squared return.

Given a return ``r`` with conditional variance ``v``, the next variance is::

    (1 - alpha - beta) * base_variance + alpha * r**2 + beta * v

Normalized by ``base_variance``, this is ``1 + alpha * decayed_sum``, where the decayed sum depends
only on ``beta``. One recurrence per ``beta`` is reused for every ``alpha``, so grid search is cheap.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.kernels import map_groups
from tickloom.plans.series import compute_hourly_returns
from tickloom.sources.tables import read_table

# Upper bound on alpha + beta, minus an epsilon so that rounding cannot push the sum above it.
_MAX_PERSISTENCE = 0.999 - 1e-12

_COARSE_STEP = 0.05
_FINEST_STEP = 0.001


def _decayed_sums(squared_returns: np.ndarray, betas: np.ndarray) -> np.ndarray:
    """Compute per-beta decayed sums of ``squared_returns - 1``, before each step and at the end."""
    sums = np.tile(np.concatenate([[0.0], squared_returns - 1]), (len(betas), 1))
    decay, shift = betas[:, None], 1
    while shift < sums.shape[1]:
        sums[:, shift:] += decay * sums[:, :-shift]
        decay, shift = decay * decay, 2 * shift
    return sums


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[float, float, float]:
    """Return the best ``(loss, alpha, beta)`` on a grid, clipping points just out of bounds."""
    betas = betas.clip(0, _MAX_PERSISTENCE)
    max_alphas = _MAX_PERSISTENCE - betas
    rows, columns = np.nonzero(alphas - (alphas[1] - alphas[0]) <= max_alphas[:, None])
    feasible_alphas = alphas[columns].clip(0, max_alphas[rows])
    variances = (
        1 + feasible_alphas[:, None] * _decayed_sums(squared_returns, betas)[rows, :-1]
    )
    losses = (np.log(variances) + squared_returns / variances).sum(axis=1)
    best = losses.argmin()
    return float(losses[best]), float(feasible_alphas[best]), float(betas[rows[best]])


def _fit_security(
    _hours: np.ndarray, returns: np.ndarray, min_returns: int
) -> Iterator[tuple]:
    """Fit by coarse-to-fine grid search, since the likelihood can have several local maxima."""
    base_variance = float(np.mean(returns**2))
    if len(returns) < min_returns or base_variance == 0:
        return
    squared_returns = returns**2 / base_variance
    coarse_grid = np.arange(0, 1, _COARSE_STEP)
    loss, alpha, beta = _grid_search(squared_returns, coarse_grid, coarse_grid)
    step = _COARSE_STEP / 3
    while step >= _FINEST_STEP:
        offsets = step * np.arange(-2, 3)
        candidate = _grid_search(squared_returns, alpha + offsets, beta + offsets)
        is_on_grid_edge = (
            max(abs(candidate[1] - alpha), abs(candidate[2] - beta)) > 1.5 * step
        )
        if not (is_on_grid_edge and candidate[0] < loss - 1e-4):
            step /= 3
        if candidate[0] < loss:
            loss, alpha, beta = candidate

    log_likelihood = -(loss + len(returns) * math.log(2 * math.pi * base_variance)) / 2
    next_variance = base_variance * (
        1 + alpha * _decayed_sums(squared_returns, np.array([beta]))[0, -1]
    )
    yield len(returns), base_variance, alpha, beta, log_likelihood, math.sqrt(
        next_variance
    )


def fit_garch(snapshots: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit each security's hourly returns by maximum likelihood, in time order and ignoring gaps."""
    return map_groups(
        compute_hourly_returns(snapshots),
        ["security_id"],
        ["snap_time", "log_return"],
        partial(_fit_security, min_returns=min_returns),
        "n_returns bigint, base_variance double, alpha double, beta double, "
        "log_likelihood double, next_volatility double",
    )


def garch_volatility_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a GARCH(1,1) model to every security, and forecast its next hourly volatility."""
    return fit_garch(read_table(spark, folder, "price_snapshots"))
