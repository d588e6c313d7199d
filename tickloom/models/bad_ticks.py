"""Score each tick with the probability that it is a bad print.

The baseline is estimated per security and hour, so the ticks are aggregated once and joined once:

* *level* is the median of three nearby hourly prices, which is robust to a single bad price;
* *drift* is the move implied by the hour's spot return and the security's fitted sensitivity;
* *noise* is the typical deviation of the security's ticks from the level, higher on volatile days.

The score is the posterior probability that a tick's error comes from a wide bad-print distribution
rather than the security's own heavy-tailed noise. It looks ahead to later hours, so it cannot be
used as a real-time filter.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.numbers import is_finite, median_of_three
from tickloom.functions.times import HOUR, hour_start, interval, steps_between
from tickloom.operators.quantiles import aggregate_with_quantiles
from tickloom.plans.correlation import fit_sensitivities, join_spot_returns
from tickloom.plans.series import (
    get_hourly_mids,
    compute_hourly_spot_returns,
    build_security_windows,
)
from tickloom.sources.storage import materialize
from tickloom.sources.tables import read_tables

# Prior probability that a tick is bad, and the typical relative error of a bad tick.
_BAD_TICK_PRIOR = 0.002
_BAD_TICK_ERROR_SCALE = 0.25

# Floor noise at one basis point, even for a price that has never moved.
_MIN_NOISE = 1e-4

# Larger hourly returns may be bad prints, so the sensitivity fit progressively downweights them.
_MAX_RETURN = 0.1

_KEY_COLUMNS = ["security_id", "snap_time"]


def _hourly_levels(ticks: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Estimate the price ``level`` and relative ``noise`` for each security and hour with ticks."""
    valid_ticks = ticks.filter(
        all_not_null("security_id", "timestamp") & is_finite("price")
    )
    quartiles = aggregate_with_quantiles(
        valid_ticks.select(
            "security_id", hour_start("timestamp").alias("snap_time"), "price"
        ),
        _KEY_COLUMNS,
        "price",
        {"lower": 0.25, "median": 0.5, "upper": 0.75},
        F.expr("count(*) AS n_ticks"),
    )
    prices = quartiles.join(
        get_hourly_mids(snapshots), _KEY_COLUMNS, "full"
    ).selectExpr(
        "*",
        "nvl(mid, median) AS seen",
        # One or two ticks are too few to serve as their own reference price.
        "nvl(mid, if(n_ticks > 2, median, NULL)) AS own",
    )

    window = build_security_windows().window
    hour = F.col("snap_time")
    nearby_prices = (
        shift("seen", n).over(window) for n in (1, 2, 3) for shift in (F.lag, F.lead)
    )
    hours_to_neighbour = F.least(
        steps_between(hour, F.lag(hour).over(window), HOUR),
        steps_between(F.lead(hour).over(window), hour, HOUR),
    )
    levels = prices.withColumns(
        {
            "witnesses": F.array_compact(F.array("own", *nearby_prices)),
            # Price uncertainty grows with the square root of the time to the nearest observation.
            "slack": F.when(all_not_null("own"), 1.0).otherwise(
                F.sqrt(hours_to_neighbour)
            ),
        }
    ).withColumn("level", median_of_three(*(F.get("witnesses", n) for n in range(3))))

    abs_error = "(abs(lower - level) + abs(upper - level)) / 2"
    median_error = F.expr("percentile_approx(miss, 0.5, 1000)")
    history_window = Window.partitionBy("security_id")
    daily_window = Window.partitionBy("security_id", hour.cast("date"))
    daily_error = F.when(
        F.count("miss").over(daily_window) >= 8, median_error.over(daily_window)
    )
    # The factor 1.5 converts a median absolute error to a standard deviation.
    noise = F.greatest(
        1.5 * median_error.over(history_window), 1.5 * daily_error, F.lit(_MIN_NOISE)
    )
    return (
        levels.filter(all_not_null("n_ticks"))
        .selectExpr(
            *_KEY_COLUMNS,
            "level",
            "slack",
            f"try_divide({abs_error}, abs(level) * slack) AS miss",
        )
        .select(*_KEY_COLUMNS, "level", (noise * F.col("slack")).alias("noise"))
    )


def _bad_print_probability(error: Column, noise: Column) -> Column:
    """Return the bad-print posterior, using Student's t (df=4) for good ticks, Cauchy for bad."""
    log_good = F.log(0.375 / noise) - 5 * F.log(F.hypot(F.lit(1.0), error / noise / 2))
    log_bad = -math.log(math.pi * _BAD_TICK_ERROR_SCALE) - 2 * F.log(
        F.hypot(F.lit(1.0), error / _BAD_TICK_ERROR_SCALE)
    )
    return F.nanvl(
        1 / (1 + (1 / _BAD_TICK_PRIOR - 1) * F.exp(log_good - log_bad)), F.lit(1.0)
    )


def _downweight_outliers(returns: DataFrame) -> DataFrame:
    """Downweight hours with an extreme return by shrinking both returns towards zero."""
    return_cols = ("log_return", "spot_return")
    max_abs = F.greatest(*map(F.abs, return_cols), F.lit(_MAX_RETURN))
    return returns.withColumns(
        {c: F.col(c) * (_MAX_RETURN / max_abs) ** 2 for c in return_cols}
    )


def score_ticks(ticks: DataFrame, snapshots: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add ``expected_price``, signed ``z_score``, ``score`` and ``is_suspect`` to each tick.

    Ticks without a finite price score 1. Ticks with insufficient surrounding data get a null
    expected price, and their score falls back to the prior.
    """
    spot_returns = materialize(compute_hourly_spot_returns(quotes))
    slopes = fit_sensitivities(
        _downweight_outliers(join_spot_returns(snapshots, ticks, spot_returns))
    )
    aligned_spot_returns = spot_returns.select(
        "ccy_pair",
        (F.col("rate_hour") - interval(HOUR)).alias("snap_time"),
        "spot_return",
    )
    baselines = (
        _hourly_levels(ticks, snapshots)
        .join(slopes.select("security_id", "ccy_pair", "slope"), "security_id", "left")
        .join(aligned_spot_returns, ["ccy_pair", "snap_time"], "left")
        .selectExpr(
            *_KEY_COLUMNS,
            "level",
            "noise",
            "level * exp(nvl(slope * spot_return, 0)) AS drifted",
        )
    )
    # The spot move may precede or follow the tick, so use the estimate closer to the tick's price.
    closest_estimate = F.expr(
        "if(abs(price - drifted) < abs(price - level), drifted, level)"
    )
    tick_errors = (
        ticks.withColumn("snap_time", hour_start("timestamp"))
        .join(baselines, _KEY_COLUMNS, "left")
        .withColumn("expected_price", closest_estimate)
        .selectExpr(
            "*", "try_divide(price - expected_price, abs(expected_price)) AS error"
        )
    )
    probability = F.coalesce(
        _bad_print_probability(F.col("error"), F.col("noise")), F.lit(_BAD_TICK_PRIOR)
    )
    return tick_errors.withColumn(
        "score", F.when(is_finite("price"), probability).otherwise(1.0)
    ).selectExpr(
        "security_id",
        "ccy_pair",
        "timestamp",
        "price",
        "expected_price",
        "error / noise AS z_score",
        "score",
        "score >= 0.5 AS is_suspect",
    )


def bad_tick_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each tick with the probability, from 0 to 1, that it is a bad print."""
    return score_ticks(
        *read_tables(spark, folder, "price_ticks", "price_snapshots", "spot_quotes")
    )
