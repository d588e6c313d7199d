"""Streaming jobs that maintain the adjusted price and rolling standard deviation tables.

Late data can change results written days earlier, so each micro-batch is logged and the affected
series and hours are recomputed from the log using the same transformations as the batch jobs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import HOUR
from tickloom.operators.rolling import DEFAULT_WINDOW
from tickloom.plans.adjustment import QUOTE_TTL, adjust_prices
from tickloom.plans.deviations import snapshot_deviations
from tickloom.plans.incremental import adjusted_price_table, deviation_table
from tickloom.sources.storage import generate_work_path
from tickloom.sources.stored import HourTable
from tickloom.sources.tables import SNAPSHOTS_SCHEMA, read_table
from tickloom.streaming.feeds import (
    read_feed_stream,
    make_recompute_handler,
    start_stream,
)

_EVENTS_SCHEMA = (
    "ccy_pair string, timestamp timestamp_ntz, value double, is_tick boolean"
)


def start_price_adjustment(
    ticks: DataFrame,
    quotes: DataFrame,
    rules: DataFrame,
    table: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain adjusted prices from a tick stream, a quote stream and static rules.

    The two streams run as one query, so they share a checkpoint and never write concurrently.
    """
    target = adjusted_price_table(ticks.sparkSession, table)
    key = ("ccy_pair", "timestamp")
    events = (
        ticks.selectExpr(*key, "price AS value", "true AS is_tick")
        .unionByName(
            quotes.selectExpr(*key, "spot_mid_rate AS value", "false AS is_tick")
        )
        .filter(all_not_null(*key))
    )
    log = HourTable(
        ticks.sparkSession, f"{table}/_arrivals", _EVENTS_SCHEMA, "timestamp", "day"
    )

    def compute_adjusted_prices(logged_events: DataFrame) -> DataFrame:
        return adjust_prices(
            logged_events.filter("is_tick").withColumnRenamed("value", "price"),
            logged_events.filter("NOT is_tick").withColumnRenamed(
                "value", "spot_mid_rate"
            ),
            rules,
        )

    handler = make_recompute_handler(
        log, target, compute_adjusted_prices, math.ceil(QUOTE_TTL / HOUR)
    )
    return start_stream(events, handler, table, every)


def start_rolling_stdev(
    snapshots: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Maintain gap-aware rolling standard deviations from a snapshot stream."""
    target = deviation_table(snapshots.sparkSession, table)
    valid_snapshots = snapshots.filter(all_not_null("security_id", "snap_time"))
    log = HourTable(
        snapshots.sparkSession,
        f"{table}/_arrivals",
        SNAPSHOTS_SCHEMA,
        "snap_time",
        "day",
    )
    handler = make_recompute_handler(
        log, target, snapshot_deviations, DEFAULT_WINDOW - 1
    )
    return start_stream(valid_snapshots, handler, table, every)


def stream_fx_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available ticks and quotes and return the FX-adjusted prices."""
    table = generate_work_path(spark, "live-prices")
    ticks = read_feed_stream(spark, folder, "price_ticks")
    quotes = read_feed_stream(spark, folder, "spot_quotes")
    rules = read_table(spark, folder, "ccy_rules")
    start_price_adjustment(ticks, quotes, rules, table).awaitTermination()
    return adjusted_price_table(spark, table).read().drop("price_date")


def stream_rolling_stdev(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available snapshots and return the rolling standard deviations."""
    table = generate_work_path(spark, "live-deviations")
    snapshots = read_feed_stream(spark, folder, "price_snapshots")
    start_rolling_stdev(snapshots, table).awaitTermination()
    return deviation_table(spark, table).read().drop("snap_date")
