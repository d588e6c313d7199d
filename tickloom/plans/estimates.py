"""Approximate aggregations using fixed-size, mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import elapsed_seconds
from tickloom.plans.adjustment import match_quotes
from tickloom.plans.series import get_hourly_mids, compute_relative_stdevs
from tickloom.sources.tables import read_table, read_tables

# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000

# HyperLogLog sketches use 2 ** 14 registers, for a standard error of 0.8%.
_REGISTER_BITS = 14

# Merge frequent-item sketches in buckets so that no single task reads them all.
_NUM_SKETCH_BUCKETS = 256


def find_busiest_securities(ticks: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find all securities with at least ``min_share`` of the ticks, and none below 80% of that.

    Each bucket reports its top ``k`` securities. An omitted security has at most ``1 / k`` of the
    bucket's ticks, and the sketch error is at most ``3.5 / k`` regardless of input order. ``k``
    keeps the combined error within 10% of ``min_share``, and the cutoff is 90% of ``min_share``.
    """
    k = math.ceil(45 / min_share)
    top_k_per_bucket = (
        ticks.filter(all_not_null("security_id"))
        .select(
            "security_id", (F.spark_partition_id() % _NUM_SKETCH_BUCKETS).alias("lane")
        )
        .groupBy("lane")
        .agg(F.expr(f"approx_top_k(security_id, {k}, {k}) AS top"))
    )
    total_ticks = ticks.selectExpr("count(security_id)").scalar()
    return (
        top_k_per_bucket.selectExpr("inline(top) AS (security_id, n_ticks)")
        .groupBy("security_id")
        .agg(F.expr("sum(n_ticks) AS est_ticks"))
        .withColumn("total_ticks", total_ticks)
        .filter(F.col("est_ticks") >= 0.9 * min_share * F.col("total_ticks"))
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself, since an unmerged sketch's estimate depends on input order.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_distinct_activity(ticks: DataFrame) -> DataFrame:
    """Estimate distinct securities and (pair, timestamp) keys by pair-day, pair, day and overall.

    A single scan builds sketches per pair and day, which are merged for the coarser grains.
    """
    # Hash the IDs because the sketch ignores empty strings.
    security_hash = F.when(all_not_null("security_id"), F.xxhash64("security_id"))
    sketches = (
        ticks.filter(all_not_null("ccy_pair", "timestamp"))
        .groupBy("ccy_pair", F.expr("date(timestamp) AS tick_date"))
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.hll_sketch_agg(security_hash, _REGISTER_BITS).alias("securities"),
            F.hll_sketch_agg(F.xxhash64("ccy_pair", "timestamp"), _REGISTER_BITS).alias(
                "instants"
            ),
        )
    )
    return (
        sketches.cube("ccy_pair", "tick_date")
        .agg(
            F.expr("sum(n_ticks) AS n_ticks"),
            _estimate_distinct_count(F.hll_union_agg("securities")).alias(
                "est_securities"
            ),
            _estimate_distinct_count(F.hll_union_agg("instants")).alias("est_instants"),
        )
        .select(
            F.when(all_not_null("ccy_pair", "tick_date"), "pair_day")
            .when(all_not_null("ccy_pair"), "pair")
            .when(all_not_null("tick_date"), "day")
            .otherwise("all")
            .alias("grain"),
            "*",
        )
    )


def estimate_quote_age_quantiles(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Estimate each pair's p50, p90, p99 and max age of the latest quote per tick, in seconds."""
    tick_keys = ticks.filter(all_not_null("ccy_pair", "timestamp")).selectExpr(
        "ccy_pair", "timestamp"
    )
    return (
        match_quotes(tick_keys, quotes, max_age=None)
        .filter(all_not_null("quote_time"))
        .withColumn("age", elapsed_seconds(F.col("timestamp"), F.col("quote_time")))
        .groupBy("ccy_pair")
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.percentile_approx("age", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias(
                "ages"
            ),
            F.expr("max(age) AS max_age"),
        )
        .selectExpr(
            "ccy_pair",
            "n_ticks",
            "ages[0] AS p50_age",
            "ages[1] AS p90_age",
            "ages[2] AS p99_age",
            "max_age",
        )
    )


def estimate_volatility_percentiles(snapshots: DataFrame) -> DataFrame:
    """Estimate the daily p5, p50 and p95 of relative standard deviation across all securities."""
    quantiles = F.percentile_approx(
        "relative_stdev", [0.05, 0.5, 0.95], _QUANTILE_ACCURACY
    )
    return (
        compute_relative_stdevs(get_hourly_mids(snapshots, positive=True))
        .groupBy(F.expr("date(snap_time) AS snap_date"))
        .agg(F.expr("count(*) AS n_values"), quantiles.alias("levels"))
        .selectExpr(
            "snap_date",
            "n_values",
            "levels[0] AS p05",
            "levels[1] AS p50",
            "levels[2] AS p95",
        )
    )


def approx_busiest_securities(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent securities (heavy hitters) in the tick feed."""
    return find_busiest_securities(read_table(spark, folder, "price_ticks"))


def approx_distinct_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct securities and (pair, timestamp) keys to size a run in advance."""
    return estimate_distinct_activity(read_table(spark, folder, "price_ticks"))


def approx_quote_age_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distribution of quote age at tick time for each currency pair."""
    return estimate_quote_age_quantiles(
        *read_tables(spark, folder, "price_ticks", "spot_quotes")
    )


def approx_volatility_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily market-wide volatility percentiles as a benchmark for securities."""
    return estimate_volatility_percentiles(read_table(spark, folder, "price_snapshots"))
