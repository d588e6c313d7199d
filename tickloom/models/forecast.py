"""Forecast the rolling standard deviation one window ahead with a pooled linear model.

Features and target are normalized by each security's typical absolute hourly return and then
log-transformed, so securities can share coefficients regardless of price or volatility. Spark
aggregates the normal equations, and only those sums are collected to the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.numbers import clamp, is_finite_positive, median_of_three
from tickloom.functions.times import HOUR, interval, parse_bound, time_literal
from tickloom.operators.rolling import DEFAULT_WINDOW
from tickloom.plans.series import get_hourly_mids, build_security_windows
from tickloom.sources.tables import read_table

TRAINING_END = "2021-11-24"

# Lookback lengths, in rows, for the activity features (mean absolute return).
_ACTIVITY_ROWS = (6, 20, 60)
FEATURES = ("constant", "current", *(f"activity_{n}" for n in _ACTIVITY_ROWS))

# Offset added to normalized activity, so that its log is defined even for a stale price.
_MIN_ACTIVITY = 0.2

# Returns above this multiple of the typical return are treated as bad prints and capped.
_MAX_TYPICAL_MOVES = 12.0

# A log standard deviation outside this range indicates a stale price or a bad print. It is clamped
# to the range to limit its influence on the fit.
_PLAUSIBLE_LOG_RANGE = (-1.5, 3.5)


def _build_features(snapshots: DataFrame, window: int) -> DataFrame:
    """Build point-in-time features and the target for hours with a positive standard deviation."""
    windows = build_security_windows()
    abs_return = F.col("move")
    typical_return = F.col("typical")
    stdev = F.col("current_stdev")
    level = median_of_three(*(F.col(f"mid_{n}") for n in range(3)))
    capped = F.least(
        F.coalesce(abs_return, typical_return), _MAX_TYPICAL_MOVES * typical_return
    )

    def compute_activity(n_rows: int) -> Column:
        rolling_sum = F.col("moved") - F.coalesce(
            windows.lag("moved", n_rows), F.lit(0.0)
        )
        return F.log(
            rolling_sum / F.least("place", F.lit(n_rows)) / typical_return
            + _MIN_ACTIVITY
        )

    is_contiguous = windows.lead("snap_time", window) - F.col("snap_time") == interval(
        window * HOUR
    )
    returns = get_hourly_mids(snapshots, positive=True).withColumns(
        {
            "move": F.abs(windows.log_return("mid")),
            "place": windows.place(),
            **{f"mid_{n}": windows.lag("mid", n) for n in range(3)},
        }
    )
    return (
        windows.with_stdev(
            returns.withColumn("level", level), "mid", window, "current_stdev"
        )
        .withColumn("typical", F.exp(windows.so_far(F.avg(F.log(abs_return)))))
        .withColumn("moved", windows.so_far(F.sum(capped)))
        .withColumns(
            {
                "unit": typical_return * F.col("level"),
                "actual_stdev": F.when(
                    is_contiguous, windows.lead("current_stdev", window)
                ),
                **{f"activity_{n}": compute_activity(n) for n in _ACTIVITY_ROWS},
            }
        )
        .filter(stdev > 0)
        .withColumns(
            {
                "constant": F.lit(1.0),
                "current": clamp(
                    F.log(F.try_divide(stdev, "unit")), *_PLAUSIBLE_LOG_RANGE
                ),
            }
        )
    )


def train_forecast(
    snapshots: DataFrame, window: int = DEFAULT_WINDOW
) -> dict[str, float]:
    """Fit ridge regression weights, which shrink to a no-change forecast when data is scarce."""
    ratio = F.greatest(F.col("actual_stdev") / F.col("unit"), F.lit(sys.float_info.min))
    training_data = (
        _build_features(snapshots, window)
        .filter("actual_stdev IS NOT NULL AND unit > 0")
        .select(*FEATURES, clamp(F.log(ratio), *_PLAUSIBLE_LOG_RANGE).alias("outcome"))
    )
    products = (
        f"nvl(sum({a} * {b}), 0)" for a in FEATURES for b in (*FEATURES, "outcome")
    )
    sums = np.reshape(training_data.selectExpr(*products).first(), (len(FEATURES), -1))
    prior_weights = np.array([name == "current" for name in FEATURES], dtype=float)
    weights = np.linalg.solve(
        sums[:, :-1] + np.eye(len(FEATURES)), sums[:, -1] + prior_weights
    )
    return dict(zip(FEATURES, weights.tolist()))


def apply_forecast(
    snapshots: DataFrame, weights: Mapping[str, float], window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Return each positive stdev with its forecast and, if known, actual value one window ahead."""
    score = sum(F.col(name) * weight for name, weight in weights.items())
    forecast = F.col("unit") * F.exp(score)
    predicted = F.when(is_finite_positive(forecast), forecast).otherwise(
        F.col("current_stdev")
    )
    return _build_features(snapshots, window).select(
        "security_id",
        "snap_time",
        "current_stdev",
        predicted.alias("predicted_stdev"),
        "actual_stdev",
    )


def backtest_forecast(
    snapshots: DataFrame, training_end: str | datetime = TRAINING_END
) -> DataFrame:
    """Train on the snapshots before ``training_end``, and forecast from then on."""
    is_training = F.col("snap_time") < time_literal(parse_bound(training_end))
    weights = train_forecast(snapshots.filter(is_training))
    return apply_forecast(snapshots, weights).filter(~is_training)


def volatility_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train on earlier weeks and forecast each security's rolling stdev 20 hours ahead."""
    return backtest_forecast(read_table(spark, folder, "price_snapshots"))
