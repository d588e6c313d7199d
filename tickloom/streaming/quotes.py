"""Streaming jobs that maintain each currency pair's latest rate and quote coverage periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import hour_start, interval
from tickloom.plans.adjustment import QUOTE_TTL
from tickloom.sources.storage import materialize, generate_work_path
from tickloom.sources.stored import KeyedTable
from tickloom.streaming.feeds import upsert_micro_batch, read_feed_stream, start_stream

_LATEST_QUOTES_SCHEMA = (
    "ccy_pair string, quote_time timestamp_ntz, spot_mid_rate double, n_quotes bigint"
)
_COVERAGE_PERIODS_SCHEMA = "ccy_pair string, covered_from timestamp_ntz, covered_until timestamp_ntz, n_quotes bigint"


def latest_spot_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table that stores the latest quote for each currency pair."""
    return KeyedTable(spark, path, _LATEST_QUOTES_SCHEMA, "ccy_pair")


def coverage_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of periods in which each currency pair has an unexpired quote."""
    return KeyedTable(spark, path, _COVERAGE_PERIODS_SCHEMA, "ccy_pair")


def start_latest_spot(
    quotes: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Start upserting each pair's latest quote. Spark's state store holds one row per pair."""
    target = latest_spot_table(quotes.sparkSession, table)
    latest_quotes = (
        quotes.filter(all_not_null("ccy_pair", "timestamp"))
        .groupBy("ccy_pair")
        .agg(
            F.expr("max(struct(timestamp AS quote_time, spot_mid_rate)) AS latest"),
            F.expr("count(*) AS n_quotes"),
        )
        .selectExpr("ccy_pair", "latest.*", "n_quotes")
    )

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Spark's state advances only if the batch is read, even in a replay that writes nothing.
        upsert_micro_batch(target, materialize(batch), batch_id)

    return start_stream(latest_quotes, upsert_batch, table, every, mode="update")


def read_latest_spot(spark: SparkSession, table: str) -> DataFrame:
    """Read the latest quotes, flagging those expired as of the latest quote across all pairs."""
    latest = latest_spot_table(spark, table).read().drop("bucket")
    as_of_time = latest.selectExpr("max(quote_time)").scalar()
    return latest.withColumn(
        "is_stale", F.col("quote_time") + interval(QUOTE_TTL) <= as_of_time
    )


def _merge_overlapping_periods(periods: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent periods for each currency pair."""
    window = Window.partitionBy("ccy_pair").orderBy("covered_from")
    prev_max_end = F.max("covered_until").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn("reached", prev_max_end)
        .withColumn(
            "covered_from",
            F.expr("max(if(covered_from <= reached, NULL, covered_from))").over(window),
        )
        .groupBy("ccy_pair", "covered_from")
        .agg(
            F.expr("max(covered_until) AS covered_until"),
            F.expr("sum(n_quotes) AS n_quotes"),
        )
    )


def _build_coverage_periods(quotes: DataFrame) -> DataFrame:
    """Build coverage periods, pre-aggregating by hour as an hour's quotes always share a period."""
    hourly_periods = quotes.groupBy(
        "ccy_pair", hour_start("timestamp").alias("hour")
    ).agg(
        F.expr("min(timestamp) AS covered_from"),
        (F.max("timestamp") + interval(QUOTE_TTL)).alias("covered_until"),
        F.expr("count(*) AS n_quotes"),
    )
    return _merge_overlapping_periods(hourly_periods)


def start_quote_coverage(
    quotes: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each pair's quote coverage periods. A late quote may merge two existing periods."""
    target = coverage_table(quotes.sparkSession, table)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(
            target, _build_coverage_periods(batch), batch_id, _merge_overlapping_periods
        )

    quote_times = quotes.filter(all_not_null("ccy_pair", "timestamp")).drop(
        "spot_mid_rate"
    )
    return start_stream(quote_times, upsert_batch, table, every)


def read_quote_coverage(spark: SparkSession, table: str) -> DataFrame:
    """Read the coverage periods, including those that are still open."""
    return coverage_table(spark, table).read().drop("bucket")


def stream_latest_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available quotes and return each pair's latest spot rate."""
    table = generate_work_path(spark, "latest-spot")
    start_latest_spot(
        read_feed_stream(spark, folder, "spot_quotes"), table
    ).awaitTermination()
    return read_latest_spot(spark, table)


def stream_quote_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available quotes and return each pair's continuous coverage periods."""
    table = generate_work_path(spark, "quote-coverage")
    start_quote_coverage(
        read_feed_stream(spark, folder, "spot_quotes"), table
    ).awaitTermination()
    return read_quote_coverage(spark, table)
