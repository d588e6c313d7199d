"""Detect calm and stressed volatility regimes for each security.

Volatility is the rolling standard deviation of hourly returns, which is far less noisy than that of
prices. A security's *stress* is the log ratio of its volatility to its calm baseline. Stress values
from all securities are pooled in a fixed-size histogram and split into the two best-separated
classes. Regime switches require high confidence (hysteresis) to avoid flapping near the threshold.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.numbers import clamp, median_of_three
from tickloom.operators.rolling import DEFAULT_WINDOW
from tickloom.plans.series import get_hourly_mids, build_security_windows
from tickloom.sources.storage import materialize
from tickloom.sources.tables import read_table

# A security's calm baseline is the median of its volatilities up to this multiple of their low
# quantile. This works even if the security is calm for only a small part of its history.
_LOW_QUANTILE, _CALM_SPAN = 0.1, 2.0

# Stress is clamped to these limits during fitting, so that neither stale prices nor bad prints
# form a separate class.
_STRESS_LIMITS = (-0.5, 2.5)
_BINS_PER_UNIT = 50

# A mid is a bad print if its log distance from the centered three-point median exceeds this.
_SPIKE = 0.1


@dataclass(frozen=True)
class RegimeModel:
    """Two-component Gaussian mixture of stress, with shared variance and a stressed-class prior."""

    calm_mean: float
    stressed_mean: float
    variance: float
    stressed_share: float

    def log_odds(self, stress: Column) -> Column:
        """Return the log odds that an hour with the given stress is in the stressed regime."""
        midpoint = (self.calm_mean + self.stressed_mean) / 2
        slope = (self.stressed_mean - self.calm_mean) / self.variance
        prior = math.log(self.stressed_share / (1 - self.stressed_share))
        return (stress - midpoint) * slope + prior


def compute_stress_levels(
    snapshots: DataFrame, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute ``volatility`` and ``stress`` per gap-free window, smoothing isolated mid spikes."""
    windows = build_security_windows()
    mid = F.col("mid")
    median = median_of_three(F.col("before"), mid, F.col("after"))
    returns = (
        get_hourly_mids(snapshots, positive=True)
        .withColumns({"before": windows.lag("mid"), "after": windows.lead("mid")})
        .withColumn(
            "mid", F.when(F.abs(F.log(mid / median)) > _SPIKE, median).otherwise(mid)
        )
        .select(
            "security_id", "snap_time", windows.log_return("mid").alias("log_return")
        )
        .filter(all_not_null("log_return"))
    )
    history_window = Window.partitionBy("security_id")
    low_quantile = F.percentile(F.nullifzero("volatility"), _LOW_QUANTILE).over(
        history_window
    )
    log_baseline = F.expr(
        f"median(if(volatility <= {_CALM_SPAN} * low, ln(volatility), NULL))"
    )
    stress = F.coalesce(
        F.log("volatility") - log_baseline.over(history_window), F.lit(-math.inf)
    )
    return (
        windows.with_stdev(returns, "log_return", window, "volatility")
        .filter(all_not_null("volatility"))
        .withColumn("low", low_quantile)
        .select("security_id", "snap_time", "volatility", stress.alias("stress"))
    )


def fit_regimes(levels: DataFrame) -> RegimeModel | None:
    """Split stress at the threshold that minimizes within-class variance (Otsu, 1979).

    A maximum-likelihood mixture would nearly collapse one class if volatility drifts rather than
    jumps. Return ``None`` if there are fewer than two distinct levels, and so only one regime.
    """
    bins = (
        F.rint(clamp(F.col("stress"), *_STRESS_LIMITS) * _BINS_PER_UNIT)
        / _BINS_PER_UNIT
    )
    histogram = levels.groupBy(bins).count().collect()
    if len(histogram) < 2:
        return None
    stress, counts = np.array(sorted(histogram), dtype=float).T

    def fit_at_threshold(threshold: float) -> RegimeModel:
        is_high = stress >= threshold
        low_mean = float(np.average(stress, weights=counts * ~is_high))
        high_mean = float(np.average(stress, weights=counts * is_high))
        variance = np.average(
            (stress - np.where(is_high, high_mean, low_mean)) ** 2, weights=counts
        )
        variance += 1 / (
            12 * _BINS_PER_UNIT**2
        )  # Add the quantization variance from binning.
        return RegimeModel(
            low_mean,
            high_mean,
            float(variance),
            float(np.average(is_high, weights=counts)),
        )

    return min(map(fit_at_threshold, stress[1:]), key=lambda model: model.variance)


def detect_regime_periods(
    levels: DataFrame, model: RegimeModel | None, confidence: float = 0.95
) -> DataFrame:
    """Return one row per security and regime period.

    A security switches when the probability of the other regime reaches ``confidence``.
    ``regime_start`` and ``regime_end`` are the end times of the period's first and last windows, so
    a switch is timestamped when it appears in the rolling volatility. ``is_switch`` is false for a
    security's first period. If ``model`` is ``None``, each security has a single calm period.
    """
    windows = build_security_windows()
    log_odds = model.log_odds(F.col("stress")) if model else F.lit(-math.inf)
    is_first = windows.place() == 1
    is_confident = F.abs(log_odds) >= math.log(confidence / (1 - confidence))
    has_changed = ~F.equal_null(windows.lag("stressed"), "stressed")
    return (
        levels.withColumns(
            {
                "is_first": is_first,
                "stressed": F.when(is_first | is_confident, log_odds > 0),
            }
        )
        .withColumn("stressed", windows.so_far(F.last("stressed", ignorenulls=True)))
        .withColumn("changed_at", F.when(has_changed, F.col("snap_time")))
        .withColumn("regime_start", windows.so_far(F.max("changed_at")))
        .groupBy("security_id", "regime_start")
        .agg(
            F.expr("max(snap_time) AS regime_end"),
            F.expr("if(bool_or(stressed), 'stressed', 'calm') AS regime"),
            F.expr("NOT bool_or(is_first) AS is_switch"),
            F.expr("count(*) AS n_windows"),
            F.expr("avg(volatility) AS mean_volatility"),
        )
    )


def volatility_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit calm and stressed regimes across all securities, and detect when each one switches."""
    levels = materialize(
        compute_stress_levels(read_table(spark, folder, "price_snapshots"))
    )
    return detect_regime_periods(levels, fit_regimes(levels))
