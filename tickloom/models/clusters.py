"""Cluster securities with k-means on the logs of median absolute return and median spread.

A single k-means run can converge to a poor local optimum, and restarts on the full dataset are
expensive. Restarts therefore run on a fixed-size grid summary, and Spark refines the best result
on the full dataset.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite_positive
from tickloom.operators.checks import require_positive
from tickloom.operators.quantiles import aggregate_with_quantiles
from tickloom.plans.series import compute_hourly_returns
from tickloom.plans.volatility import compute_relative_spreads
from tickloom.sources.storage import materialize
from tickloom.sources.tables import read_table

_GRID_SIDE = 64
_RESTARTS = 30


def compute_security_features(snapshots: DataFrame) -> DataFrame:
    """Return each security's median absolute hourly return and median spread, if both positive."""
    abs_returns = (
        compute_hourly_returns(snapshots)
        .groupBy("security_id")
        .agg(F.expr("median(abs(log_return)) AS typical_move"))
    )
    spreads = aggregate_with_quantiles(
        compute_relative_spreads(snapshots).select("security_id", "spread"),
        ["security_id"],
        "spread",
        {"typical_spread": 0.5},
        spread_by=F.expr("signum(spread) * rint(4 * log1p(abs(spread) * 1e9))"),
    )
    return abs_returns.join(spreads, "security_id").filter(
        is_finite_positive(F.col("typical_move"))
        & is_finite_positive(F.col("typical_spread"))
    )


def _grid_summary(points: DataFrame) -> np.ndarray:
    """Bin the points into a grid and return the mean x, mean y and count of each cell."""
    extent = points.selectExpr("greatest(max(x) - min(x), max(y) - min(y))").scalar()
    cell = F.array(
        *(F.floor(F.try_divide(axis, extent) * _GRID_SIDE) for axis in ("x", "y"))
    )
    by_cell = points.withColumn("square", cell).groupBy("square")
    rows = by_cell.agg(F.avg("x"), F.avg("y"), F.count("*")).collect()
    return np.array(sorted(row[1:] for row in rows), dtype=float).reshape(-1, 3)


def _init_centroids(summary: np.ndarray, k: int) -> np.ndarray:
    """Return the best centroids from several weighted k-means++ runs on the grid summary."""
    points, weights = summary[:, :2], summary[:, 2]
    if len(points) <= k:
        return np.resize(points, (k, 2))
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, 2))
        seed_weights = weights
        for _ in range(k):
            centroids = np.vstack(
                [centroids, rng.choice(points, p=seed_weights / seed_weights.sum())]
            )
            seed_weights = weights * squared_distances(centroids).min(axis=1)
        while True:
            membership = weights * (
                squared_distances(centroids).argmin(axis=1) == np.arange(k)[:, None]
            )
            sizes = membership.sum(axis=1, keepdims=True)
            new_centroids = np.where(
                sizes > 0, membership @ points / sizes.clip(min=1), centroids
            )
            if np.allclose(new_centroids, centroids, rtol=1e-12, atol=0):
                return centroids
            centroids = new_centroids

    runs = (run_kmeans() for _ in range(_RESTARTS))
    return min(
        runs, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )


def _nearest(centroids: np.ndarray) -> Column:
    """Return a struct with the nearest centroid's squared ``distance`` and ``cluster_id``."""
    candidates = ", ".join(
        f"struct(pow(x - ({x!r}D), 2) + pow(y - ({y!r}D), 2) AS distance, {i} AS cluster_id)"
        for i, (x, y) in enumerate(centroids.tolist())
    )
    return F.expr(f"array_min(array({candidates}))")


def _refine_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm to convergence, reseeding an empty cluster with the farthest point."""
    while True:
        clusters = (
            points.withColumn("nearest", _nearest(centroids))
            .groupBy("nearest.cluster_id")
            .agg(
                F.expr("array(avg(x), avg(y)) AS mean"),
                F.expr("max(struct(nearest.distance, x, y)) AS remotest"),
            )
            .collect()
        )
        new_centroids = centroids.copy()
        for row in clusters:
            new_centroids[row.cluster_id] = row.mean
        empty_clusters = set(range(len(centroids))) - {
            row.cluster_id for row in clusters
        }
        distance, *farthest_point = max(
            (tuple(row.remotest) for row in clusters), default=(0.0,)
        )
        if empty_clusters and distance > 1e-24:
            new_centroids[min(empty_clusters)] = farthest_point
        elif np.allclose(
            new_centroids, centroids, rtol=1e-12, atol=1e-4 * np.sqrt(distance)
        ):
            return centroids
        centroids = new_centroids


def cluster_securities(features: DataFrame, k: int = 4) -> DataFrame:
    """Add ``cluster_id``, ordered from 0 (least volatile) to ``k - 1`` (most volatile)."""
    require_positive(k=k)
    points = materialize(features).selectExpr(
        "*", "ln(typical_move) AS x", "ln(typical_spread) AS y"
    )
    centroids = _refine_centroids(points, _init_centroids(_grid_summary(points), k))
    sorted_centroids = centroids[np.argsort(centroids[:, 0], kind="stable")]
    return points.select(
        *features.columns, _nearest(sorted_centroids)["cluster_id"].alias("cluster_id")
    )


def security_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group securities into four clusters, so that limits and alerts can be set per cluster."""
    return cluster_securities(
        compute_security_features(read_table(spark, folder, "price_snapshots"))
    )
