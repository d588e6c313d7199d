"""Reports on the raw tick feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import HOUR, elapsed_seconds, hour_start, period_start
from tickloom.operators.interval import interval_join
from tickloom.operators.latest import get_latest_per_key
from tickloom.operators.ordered import OrderedGroups, place, previous
from tickloom.operators.rolling import DEFAULT_WINDOW
from tickloom.plans.adjustment import QUOTE_TTL
from tickloom.plans.series import get_hourly_mids, build_security_windows
from tickloom.sources.storage import materialize
from tickloom.sources.tables import read_table, read_tables


def get_latest_prices(ticks: DataFrame) -> DataFrame:
    """Return the latest tick per security, breaking ties by descending price, then pair."""
    valid_ticks = ticks.filter(all_not_null("security_id", "timestamp"))
    prices = valid_ticks.selectExpr("security_id", "timestamp", "price", "ccy_pair")
    return get_latest_per_key(prices, ["security_id"], ["timestamp"])


def number_ticks(ticks: DataFrame) -> DataFrame:
    """Number each pair's ticks by time, security and price, and add the time between ticks."""
    order_columns = ["timestamp", "security_id", "price"]
    valid_ticks = ticks.filter(all_not_null("ccy_pair", "timestamp"))
    time_bucket = period_start("timestamp", 6 * HOUR)
    series = OrderedGroups(
        valid_ticks, ["ccy_pair"], order_columns, spread_by=time_bucket, nulls_last=True
    )
    elapsed = elapsed_seconds(F.col("timestamp"), F.col("previous_time"))
    return series.with_totals(
        seq_no=place(), previous_time=previous("timestamp")
    ).select(
        "ccy_pair",
        "seq_no",
        *order_columns,
        "previous_time",
        elapsed.alias("elapsed_seconds"),
    )


def find_collisions(ticks: DataFrame) -> DataFrame:
    """Summarize ticks sharing a pair and timestamp, which the price adjustment deduplicates."""
    key_columns = ["ccy_pair", "timestamp"]
    # Distinct aggregates expand the input rows, so compute them only for the few duplicate keys.
    duplicate_keys = (
        ticks.filter(all_not_null(*key_columns))
        .groupBy(*key_columns)
        .count()
        .filter("count > 1")
        .select(*key_columns)
    )
    return (
        ticks.join(materialize(duplicate_keys), key_columns, "left_semi")
        .groupBy(*key_columns)
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count(DISTINCT security_id) AS n_securities"),
            F.expr("count(DISTINCT price) AS n_prices"),
            F.expr("max(price) AS kept_price"),
            F.expr("min(price) AS lowest_price"),
        )
    )


def join_closing_ticks_to_quotes(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Join each currency pair's hourly closing tick to all quotes valid at its timestamp."""
    prices = ticks.filter(all_not_null("ccy_pair", "timestamp")).select(
        "ccy_pair",
        hour_start("timestamp").alias("hour"),
        F.expr("timestamp AS close_time"),
        F.expr("price AS close_price"),
    )
    closing_ticks = get_latest_per_key(
        prices, ["hour", "ccy_pair"], ["close_time"]
    ).drop("hour")
    return interval_join(
        materialize(closing_ticks),
        quotes.selectExpr("ccy_pair", "timestamp AS quote_time", "spot_mid_rate"),
        by=["ccy_pair"],
        left_time="close_time",
        right_time="quote_time",
        tolerance=QUOTE_TTL,
    )


def find_off_market_ticks(
    ticks: DataFrame,
    snapshots: DataFrame,
    limit: float = 5.0,
    window_size: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Find ticks more than ``limit`` rolling standard deviations from the start-of-hour mid."""
    mids = build_security_windows().with_stdev(
        get_hourly_mids(snapshots), "mid", window_size, "mid_stdev"
    )
    return (
        ticks.filter(all_not_null("security_id", "timestamp") & is_finite("price"))
        .withColumn("snap_time", hour_start("timestamp"))
        .join(mids.filter("mid_stdev > 0"), ["snap_time", "security_id"])
        .selectExpr(
            "security_id",
            "ccy_pair",
            "timestamp",
            "price",
            "snap_time",
            "mid",
            "mid_stdev",
            "try_divide(price - mid, mid_stdev) AS distance",
        )
        .filter(F.abs("distance") > limit)
    )


def latest_price_per_security(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most recent tick for each security."""
    return get_latest_prices(read_table(spark, folder, "price_ticks"))


def tick_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Number each currency pair's ticks over its full history and add the time between them."""
    return number_ticks(read_table(spark, folder, "price_ticks"))


def price_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Report the prices that the adjustment deduplicates by currency pair and timestamp."""
    return find_collisions(read_table(spark, folder, "price_ticks"))


def closing_tick_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """List the quotes from the hour before each hourly closing tick, for auditing its price."""
    return join_closing_ticks_to_quotes(
        *read_tables(spark, folder, "price_ticks", "spot_quotes")
    )


def off_market_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Find ticks that are outliers relative to their security's start-of-hour mid price."""
    return find_off_market_ticks(
        *read_tables(spark, folder, "price_ticks", "price_snapshots")
    )
