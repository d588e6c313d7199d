"""Reports on adjusted prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.conversion import NO_FACTOR, NO_SPOT_RATE
from tickloom.functions.nulls import all_not_null
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import hour_start
from tickloom.operators.hourly import HourlySeries
from tickloom.operators.rolling import DEFAULT_WINDOW
from tickloom.plans.adjustment import INPUT_TABLES, adjust_prices, adjust_ticks
from tickloom.sources.tables import read_tables


def summarize_daily_quality(adjusted: DataFrame) -> DataFrame:
    """Count converted prices, unconverted prices and failures by reason, per pair and day."""
    message = F.col("error_message")
    is_unflagged_invalid = ~is_finite("new_price") & ~F.col("insufficient_data")
    return (
        adjusted.groupBy("ccy_pair", F.expr("date(timestamp) AS price_date"))
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("count_if(conversion_applied) AS n_converted"),
            F.expr(
                "count_if(NOT conversion_applied AND NOT insufficient_data) AS n_unconverted"
            ),
            F.count_if(message == NO_FACTOR).alias("n_no_factor"),
            F.count_if(message == NO_SPOT_RATE).alias("n_no_spot"),
            F.count_if(is_unflagged_invalid).alias("n_unflagged_bad"),
        )
        .selectExpr("*", "(n_no_factor + n_no_spot) / n_rows AS insufficient_share")
    )


def build_hourly_bars(adjusted_ticks: DataFrame) -> DataFrame:
    """Aggregate finite adjusted prices into OHLC bars per security, pair and hour."""
    ticks = adjusted_ticks.filter(
        all_not_null("security_id", "ccy_pair", "timestamp")
    ).select(
        "security_id",
        "ccy_pair",
        hour_start("timestamp").alias("hour_start"),
        F.when(is_finite("new_price"), F.struct("timestamp", "new_price")).alias(
            "tick"
        ),
    )
    return ticks.groupBy("security_id", "ccy_pair", "hour_start").agg(
        F.expr("count(tick) AS n_priced"),
        F.expr("count_if(tick IS NULL) AS n_unpriced"),
        F.expr("min(tick).new_price AS open_price"),
        F.expr("max(tick.new_price) AS high_price"),
        F.expr("min(tick.new_price) AS low_price"),
        F.expr("max(tick).new_price AS close_price"),
    )


def compute_close_stdevs(
    bars: DataFrame, window_size: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the standard deviation of each series' hourly closes over contiguous windows."""
    series = HourlySeries("security_id", "ccy_pair", time="hour_start")
    closes = bars.filter(all_not_null("close_price")).select(
        *series.by,
        "hour_start",
        "close_price",
        series.has_hours(window_size).alias("is_contiguous"),
    )
    return series.with_stdev(closes, "close_price", window_size, "close_stdev")


def fx_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count the outcomes of the price adjustment per pair and day."""
    return summarize_daily_quality(
        adjust_prices(*read_tables(spark, folder, *INPUT_TABLES))
    )


def adjusted_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate adjusted ticks into hourly open, high, low and close (OHLC) bars."""
    return build_hourly_bars(adjust_ticks(*read_tables(spark, folder, *INPUT_TABLES)))


def adjusted_price_rolling_stdev(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust prices, then compute the gap-aware rolling standard deviation of hourly closes."""
    return compute_close_stdevs(adjusted_hourly_bars(spark, folder))
