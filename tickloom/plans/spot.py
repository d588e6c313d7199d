"""Statistics for irregularly spaced spot quotes, and alternative ways to match rates to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import (
    HOUR,
    MICROSECOND,
    elapsed_seconds,
    interval,
    period_start,
    steps_between,
)
from tickloom.operators.asof import interpolate
from tickloom.operators.cells import TIME_BUCKET, replicate_to_adjacent_buckets
from tickloom.operators.interval import aggregate_in_range
from tickloom.operators.moments import RollingMoments
from tickloom.operators.ordered import OrderedGroups, following
from tickloom.operators.rolling import DEFAULT_WINDOW, apply_rolling_window
from tickloom.operators.series import SeriesWindow
from tickloom.plans.adjustment import QUOTE_TTL
from tickloom.plans.series import filter_valid_quotes
from tickloom.sources.storage import materialize
from tickloom.sources.tables import read_table, read_tables


def quote_bands(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute the count, range and mean of valid, unexpired quotes at each tick timestamp."""
    return aggregate_in_range(
        ticks,
        filter_valid_quotes(quotes),
        by=["ccy_pair"],
        time="timestamp",
        value="rate",
        tolerance=QUOTE_TTL,
    ).withColumnsRenamed(
        {
            "count": "n_quotes",
            "oldest_time": "oldest_quote_time",
            "min": "min_rate",
            "max": "max_rate",
            "mean": "mean_rate",
        }
    )


def interpolated_rates(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Interpolate a rate at each tick timestamp; ``basis`` records which sides had a quote."""
    return interpolate(
        ticks,
        filter_valid_quotes(quotes),
        by=["ccy_pair"],
        time="timestamp",
        value="rate",
        tolerance=QUOTE_TTL,
    ).select(
        "ccy_pair",
        "timestamp",
        "before_time",
        "after_time",
        F.expr("estimate AS estimated_rate"),
        F.when(all_not_null("before_time", "after_time"), "both")
        .when(all_not_null("before_time"), "before")
        .when(all_not_null("after_time"), "after")
        .otherwise("none")
        .alias("basis"),
    )


def compute_quote_stdevs(
    quotes: DataFrame, window_size: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute the stdev of each pair's last ``window_size`` quotes, regardless of time gaps."""

    def add_rolling_stats(df: DataFrame, series: SeriesWindow) -> DataFrame:
        start = F.coalesce(
            series.lag("timestamp", window_size - 1), series.so_far(F.min("timestamp"))
        )
        quotes_with_span = df.withColumns(
            {
                "seq_no": series.place(),
                "span_seconds": elapsed_seconds(F.col("timestamp"), start),
            }
        )
        moments = RollingMoments(
            quotes_with_span, series, ["spot_mid_rate"], window_size
        )
        return moments.with_columns(
            {
                "n_values": moments.count("spot_mid_rate"),
                "rate_stdev": moments.stdev("spot_mid_rate"),
            }
        )

    keyed_quotes = quotes.filter(all_not_null("ccy_pair", "timestamp"))
    order_cols = ["timestamp", "spot_mid_rate"]
    six_hour_bucket = period_start("timestamp", 6 * HOUR)
    return (
        OrderedGroups(
            keyed_quotes,
            ["ccy_pair"],
            order_cols,
            spread_by=six_hour_bucket,
            nulls_last=True,
        )
        .with_trailing(window_size, add_rolling_stats)
        .selectExpr(
            "ccy_pair", "seq_no", "timestamp", "n_values", "rate_stdev", "span_seconds"
        )
    )


def compute_time_weighted_rates(quotes: DataFrame) -> DataFrame:
    """Average rates per pair and hour, weighting each by the time until it is replaced or expires."""
    bucketed = replicate_to_adjacent_buckets(
        filter_valid_quotes(quotes), "timestamp", HOUR, QUOTE_TTL
    )
    quote_time = F.col("timestamp")
    hour_start = F.col(TIME_BUCKET)
    valid_until = F.least(
        "next_time", quote_time + interval(QUOTE_TTL), hour_start + interval(HOUR)
    )
    return (
        OrderedGroups(bucketed, [TIME_BUCKET, "ccy_pair"], ["timestamp", "rate"])
        .with_totals(next_time=following("timestamp"))
        .withColumn(
            "held",
            steps_between(valid_until, F.greatest(quote_time, hour_start), MICROSECOND),
        )
        .filter("held > 0")  # Keeps only the highest rate when timestamps tie.
        .groupBy("ccy_pair", TIME_BUCKET)
        .agg(
            F.count_if(quote_time >= hour_start).alias("n_new_rates"),
            F.expr("sum(held) / 1e6 AS covered_seconds"),
            F.expr("sum(rate * held) / sum(held) AS weighted_rate"),
        )
        .withColumnRenamed(TIME_BUCKET, "hour_start")
    )


def realized_volatility(quotes: DataFrame) -> DataFrame:
    """Compute each pair's daily volatility from quote-to-quote log returns, excluding outages."""
    rates = (
        filter_valid_quotes(quotes)
        .groupBy("ccy_pair", "timestamp")
        .agg(F.max("rate").alias("rate"))
    )

    def add_log_return(df: DataFrame, series: SeriesWindow) -> DataFrame:
        is_within_ttl = F.col("timestamp") - series.lag("timestamp") < interval(
            QUOTE_TTL
        )
        return df.withColumn(
            "move", F.when(is_within_ttl, F.log(F.col("rate") / series.lag("rate")))
        )

    return (
        apply_rolling_window(
            materialize(rates),
            ["ccy_pair"],
            ["timestamp"],
            2,
            QUOTE_TTL,
            add_log_return,
        )
        .filter(all_not_null("move"))
        .groupBy("ccy_pair", F.expr("date(timestamp) AS quote_date"))
        .agg(
            F.expr("count(*) AS n_returns"),
            F.expr("sqrt(sum(move * move)) AS realized_volatility"),
            F.expr("max(abs(move)) AS largest_move"),
        )
    )


def spot_band_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the hour of quotes before each price to show sensitivity to quote selection."""
    return quote_bands(*read_tables(spark, input_dir, "price_ticks", "spot_quotes"))


def spot_interpolated_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Interpolate the spot rate at each tick timestamp for repricing. Uses look-ahead quotes."""
    return interpolated_rates(
        *read_tables(spark, input_dir, "price_ticks", "spot_quotes")
    )


def spot_rolling_stdev(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the rolling standard deviation over each pair's last 20 quotes."""
    return compute_quote_stdevs(read_table(spark, input_dir, "spot_quotes"))


def spot_time_weighted_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resample irregular quotes to hourly time-weighted average rates."""
    return compute_time_weighted_rates(read_table(spark, input_dir, "spot_quotes"))


def spot_realized_volatility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each pair's daily realized volatility."""
    return realized_volatility(read_table(spark, input_dir, "spot_quotes"))
