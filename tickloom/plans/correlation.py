"""Hourly return correlations between securities and their currency pairs, and between pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.moments import RollingMoments
from tickloom.operators.rolling import DEFAULT_WINDOW
from tickloom.plans.series import (
    compute_hourly_returns,
    compute_hourly_spot_returns,
    get_primary_pairs,
    build_security_windows,
)
from tickloom.sources.storage import materialize
from tickloom.sources.tables import read_table, read_tables

MIN_SHARED_HOURS = 20


def join_spot_returns(
    snapshots: DataFrame, ticks: DataFrame, spot_returns: DataFrame
) -> DataFrame:
    """Inner join each security's ``log_return`` to its primary pair's ``spot_return`` by hour."""
    return (
        compute_hourly_returns(snapshots)
        .join(get_primary_pairs(ticks), "security_id")
        .join(
            spot_returns.withColumnRenamed("rate_hour", "snap_time"),
            ["ccy_pair", "snap_time"],
        )
    )


def compute_rolling_correlations(
    returns: DataFrame, window_size: int = DEFAULT_WINDOW
) -> DataFrame:
    """Correlate security and spot returns over contiguous windows; null if either is constant."""
    series = build_security_windows()
    columns = ("log_return", "spot_return")
    flagged = returns.withColumn("is_whole", series.has_hours(window_size))
    moments = RollingMoments(
        flagged, series, columns, window_size, correlated=[columns]
    )
    return (
        moments.with_columns({"correlation": moments.correlation(*columns)})
        .filter("is_whole")
        .selectExpr("security_id", "snap_time", "ccy_pair", "correlation")
    )


def fit_sensitivities(
    returns: DataFrame, min_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Fit a least-squares regression of each security's returns on its pair's spot returns."""
    moments = returns.groupBy("security_id", "ccy_pair").agg(
        F.expr("count(*) AS n_hours"),
        F.expr("min(spot_return) < max(spot_return) AS x_varies"),
        F.expr("min(log_return) < max(log_return) AS y_varies"),
        F.expr("avg(spot_return) AS mean_x"),
        F.expr("avg(log_return) AS mean_y"),
        F.expr("var_pop(spot_return) AS var_x"),
        F.expr("var_pop(log_return) AS var_y"),
        F.expr("covar_pop(spot_return, log_return) AS covariance"),
    )
    return moments.filter(
        f"n_hours >= {min_hours:d} AND x_varies AND y_varies"
    ).selectExpr(
        "security_id",
        "ccy_pair",
        "n_hours",
        "covariance / var_x AS slope",
        "mean_y - covariance / var_x * mean_x AS intercept",
        "(covariance / var_x) * (covariance / var_y) AS r_squared",
    )


def compute_correlation_matrix(
    quotes: DataFrame, min_hours: int = MIN_SHARED_HOURS
) -> DataFrame:
    """Compute pairwise covariance and correlation of hourly spot returns over overlapping hours.

    The self-join is partitioned by hour, and each task aggregates partially before the matrix is
    shuffled.
    """
    returns = materialize(compute_hourly_spot_returns(quotes))
    returns_a, returns_b = (
        returns.toDF(f"pair_{side}", "rate_hour", side) for side in "ab"
    )
    moments = (
        returns_a.join(returns_b, "rate_hour")
        .filter("pair_a < pair_b")
        .groupBy("pair_a", "pair_b")
        .agg(
            F.expr("count(*) AS n_hours"),
            F.expr("min(a) < max(a) AND min(b) < max(b) AS both_vary"),
            F.expr("covar_samp(a, b) AS covariance"),
            F.expr("stddev_samp(a) * stddev_samp(b) AS scale"),
        )
    )
    return moments.filter(f"n_hours >= {max(min_hours, 2):d}").selectExpr(
        "pair_a",
        "pair_b",
        "n_hours",
        "if(both_vary, covariance, 0D) AS covariance",
        "if(both_vary, try_divide(covariance, scale), NULL) AS correlation",
    )


def _read_paired_returns(spark: SparkSession, folder: str) -> DataFrame:
    snapshots, ticks = read_tables(spark, folder, "price_snapshots", "price_ticks")
    spot_returns = compute_hourly_spot_returns(read_table(spark, folder, "spot_quotes"))
    return join_spot_returns(snapshots, ticks, spot_returns)


def rolling_spot_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the rolling correlation of each security's returns with its pair's spot returns."""
    return compute_rolling_correlations(_read_paired_returns(spark, folder))


def spot_sensitivity_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit each security's hedge ratio against its pair's spot rate."""
    return fit_sensitivities(_read_paired_returns(spark, folder))


def pair_return_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the covariance and correlation matrix of hourly spot returns."""
    return compute_correlation_matrix(read_table(spark, folder, "spot_quotes"))
