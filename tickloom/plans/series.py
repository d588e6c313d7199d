"""Cleaned hourly time series used as input to most statistics.

Each is built by aggregating a raw feed, so partial aggregation reduces hot keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.numbers import is_finite, is_finite_positive
from tickloom.functions.times import HOUR, hour_ceiling, micros_into_period
from tickloom.operators.hourly import HourlySeries
from tickloom.operators.latest import get_latest_per_key
from tickloom.operators.rolling import DEFAULT_WINDOW


def build_security_windows() -> HourlySeries:
    """Build hourly windows partitioned by security and ordered by snapshot time."""
    return HourlySeries("security_id", time="snap_time")


def filter_hourly_snapshots(snapshots: DataFrame) -> DataFrame:
    """Keep snapshots with a non-null security ID and a timestamp exactly on the hour."""
    is_whole_hour = micros_into_period(F.col("snap_time"), HOUR) == 0
    return snapshots.filter(all_not_null("security_id", "snap_time") & is_whole_hour)


def get_hourly_mids(snapshots: DataFrame, *, positive: bool = False) -> DataFrame:
    """Return the max finite ``mid`` per security and whole hour; ``positive`` requires mid > 0."""
    is_valid = is_finite_positive(F.col("mid")) if positive else is_finite("mid")
    valid_snapshots = filter_hourly_snapshots(snapshots).filter(is_valid)
    return valid_snapshots.groupBy("security_id", "snap_time").agg(
        F.max("mid").alias("mid")
    )


def compute_hourly_returns(snapshots: DataFrame) -> DataFrame:
    """Compute each security's ``log_return`` between consecutive hourly mids, never across gaps."""
    log_return = build_security_windows().log_return("mid").alias("log_return")
    returns = get_hourly_mids(snapshots, positive=True).select(
        "security_id", "snap_time", log_return
    )
    return returns.filter(all_not_null("log_return"))


def compute_relative_stdevs(
    mids: DataFrame, window_size: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute relative stdev (stdev / mean) for each gap-free window of positive hourly mids."""
    windows = build_security_windows().with_stdev(
        mids, "mid", window_size, "stdev", "mean"
    )
    complete_windows = windows.filter(all_not_null("stdev"))
    return complete_windows.selectExpr(
        "security_id", "snap_time", "stdev / mean AS relative_stdev"
    )


def filter_valid_quotes(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a non-null currency pair and timestamp and a finite, positive rate."""
    has_valid_rate = is_finite_positive(F.col("spot_mid_rate"))
    return quotes.filter(
        all_not_null("ccy_pair", "timestamp") & has_valid_rate
    ).selectExpr("ccy_pair", "timestamp", "spot_mid_rate AS rate")


def get_hourly_rates(quotes: DataFrame) -> DataFrame:
    """Return each pair's latest quote as of each whole ``rate_hour``, if less than an hour old."""
    quotes_with_hour = filter_valid_quotes(quotes).withColumn(
        "rate_hour", hour_ceiling("timestamp")
    )
    return get_latest_per_key(
        quotes_with_hour, ["ccy_pair", "rate_hour"], ["timestamp"]
    )


def compute_hourly_spot_returns(quotes: DataFrame) -> DataFrame:
    """Compute each pair's ``spot_return``, the log return between consecutive hourly rates."""
    spot_return = HourlySeries("ccy_pair", time="rate_hour").log_return("rate")
    returns = get_hourly_rates(quotes).select(
        "ccy_pair", "rate_hour", spot_return.alias("spot_return")
    )
    return returns.filter(all_not_null("spot_return"))


def get_primary_pairs(ticks: DataFrame) -> DataFrame:
    """Return the ``ccy_pair`` with the most ticks per security, breaking ties alphabetically."""
    return (
        ticks.filter(all_not_null("security_id", "ccy_pair", "timestamp"))
        .groupBy("security_id", "ccy_pair")
        .count()
        .groupBy("security_id")
        .agg(F.expr("min(struct(-count, ccy_pair)).ccy_pair AS ccy_pair"))
    )
