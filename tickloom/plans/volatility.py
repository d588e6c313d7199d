"""Volatility and spread reports on each security's hourly mid prices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.numbers import is_finite, is_finite_positive
from tickloom.operators.quantiles import aggregate_with_quantiles
from tickloom.operators.rolling import DEFAULT_WINDOW
from tickloom.plans.series import (
    get_hourly_mids,
    compute_hourly_returns,
    compute_relative_stdevs,
    build_security_windows,
)
from tickloom.sources.tables import read_table


def compute_multi_window_stdevs(
    snapshots: DataFrame, window_sizes: Sequence[int] = (5, DEFAULT_WINDOW, 168)
) -> DataFrame:
    """Compute ``stdev_<n>`` per window size and the ratio of shortest- to longest-window stdev."""
    security_windows = build_security_windows()
    df = get_hourly_mids(snapshots)
    for window_size in window_sizes:
        df = security_windows.with_stdev(df, "mid", window_size, f"stdev_{window_size}")
    ratio = F.try_divide(f"stdev_{min(window_sizes)}", f"stdev_{max(window_sizes)}")
    return df.drop("mid").withColumn("short_long_ratio", ratio)


def find_band_breaches(
    snapshots: DataFrame, limit: float = 3.0, window_size: int = DEFAULT_WINDOW
) -> DataFrame:
    """Find mids whose absolute z-score over the prior ``window_size`` hours exceeds ``limit``."""
    security_windows = build_security_windows()
    has_previous_hour = security_windows.has_hours(2)
    stat_columns = ("prior_stdev", "prior_mean")
    return (
        security_windows.with_stdev(
            get_hourly_mids(snapshots), "mid", window_size, *stat_columns
        )
        .withColumns(
            {
                name: F.when(has_previous_hour, security_windows.lag(name))
                for name in stat_columns
            }
        )
        .selectExpr("*", "try_divide(mid - prior_mean, prior_stdev) AS z_score")
        .filter(F.abs("z_score") > limit)
    )


def rank_most_volatile(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` securities per hour by relative stdev. Each task ranks locally first."""
    rank_window = Window.partitionBy("snap_time").orderBy(
        F.desc("relative_stdev"), "security_id"
    )
    return (
        compute_relative_stdevs(get_hourly_mids(snapshots, positive=True))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .selectExpr("snap_time", "place", "security_id", "relative_stdev")
    )


def compute_ewma_volatility(snapshots: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the square root of the EWMA of squared log returns. Gaps add no extra decay."""
    variance_df = build_security_windows().with_exponential_mean(
        compute_hourly_returns(snapshots),
        "variance",
        F.expr("log_return * log_return"),
        decay,
    )
    return variance_df.selectExpr(
        "security_id", "snap_time", "log_return", "sqrt(variance) AS volatility"
    )


def compute_relative_spreads(snapshots: DataFrame) -> DataFrame:
    """Keep raw snapshots with finite prices and a positive mid; add ``spread`` relative to mid."""
    has_valid_prices = (
        is_finite("bid") & is_finite("ask") & is_finite_positive(F.col("mid"))
    )
    valid_snapshots = snapshots.filter(all_not_null("security_id") & has_valid_prices)
    return valid_snapshots.selectExpr("*", "(ask - bid) / mid AS spread")


def summarize_daily_spreads(snapshots: DataFrame) -> DataFrame:
    """Aggregate bid-ask spreads in basis points per security and day.

    Crossed quotes (bid > ask) are counted but excluded from the spread statistics.
    """
    spreads = (
        compute_relative_spreads(snapshots)
        .filter(all_not_null("snap_time"))
        .selectExpr(
            "security_id",
            "date(snap_time) AS snap_date",
            "if(bid > ask, NULL, spread * 1e4) AS bps",
        )
    )
    return aggregate_with_quantiles(
        spreads,
        ["security_id", "snap_date"],
        "bps",
        {"median_spread_bps": 0.5},
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(bps IS NULL) AS n_crossed"),
        F.expr("avg(bps) AS mean_spread_bps"),
        F.expr("max(bps) AS max_spread_bps"),
    ).selectExpr(
        "security_id",
        "snap_date",
        "n_rows",
        "n_crossed",
        "mean_spread_bps",
        "median_spread_bps",
        "max_spread_bps",
    )


def rolling_stdev_multi_window(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each security's 5-hour, 20-hour and weekly rolling standard deviations."""
    return compute_multi_window_stdevs(read_table(spark, folder, "price_snapshots"))


def mid_band_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Find hourly mids more than three standard deviations from the prior 20-hour mean."""
    return find_band_breaches(read_table(spark, folder, "price_snapshots"))


def most_volatile_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the ten most volatile securities in each hour."""
    return rank_most_volatile(read_table(spark, folder, "price_snapshots"))


def ewma_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exponentially weighted hourly volatility without resetting at gaps."""
    return compute_ewma_volatility(read_table(spark, folder, "price_snapshots"))


def daily_spread_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each security's bid-ask spread by day."""
    return summarize_daily_spreads(read_table(spark, folder, "price_snapshots"))
