"""Robust volatility estimation that excludes bad prints by sigma clipping."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.kernels import map_groups
from tickloom.plans.series import compute_hourly_returns
from tickloom.sources.tables import read_table


def _stdev(sorted_values: np.ndarray) -> float:
    return (
        float(sorted_values.std(ddof=1))
        if sorted_values[0] != sorted_values[-1]
        else 0.0
    )


def _sigma_clip(returns: np.ndarray, limit: float, min_returns: int) -> Iterator[tuple]:
    if len(returns) < min_returns:
        return
    inliers, n_rounds = returns, 0
    while (stdev := _stdev(inliers)) > 0:
        within_limit = np.abs(inliers - inliers.mean()) <= limit * stdev
        if within_limit.all():
            break
        inliers = inliers[within_limit]
        n_rounds = n_rounds + 1
    yield len(returns), _stdev(returns), len(inliers), stdev, n_rounds


def clip_volatility(
    snapshots: DataFrame, limit: float = 3.0, min_returns: int = 20
) -> DataFrame:
    """Drop hourly returns over ``limit`` standard deviations from the mean, until convergence.

    Each security iterates independently, so slow convergence adds no extra passes over the others.
    """
    if limit < 1:
        raise ValueError(f"a limit of {limit} deviations could drop every return")
    return map_groups(
        compute_hourly_returns(snapshots),
        ["security_id"],
        ["log_return"],
        partial(_sigma_clip, limit=limit, min_returns=min_returns),
        "n_returns bigint, raw_stdev double, n_kept bigint, clipped_stdev double, n_rounds int",
    )


def sigma_clipped_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each security's hourly volatility, excluding outlier returns."""
    return clip_volatility(read_table(spark, folder, "price_snapshots"))
