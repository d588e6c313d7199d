"""Streaming jobs that ingest deduplicated ticks and maintain hourly OHLC bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.nulls import all_not_null
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import hour_start
from tickloom.sources.storage import generate_work_path
from tickloom.sources.stored import HourTable
from tickloom.sources.tables import TICKS_SCHEMA
from tickloom.streaming.feeds import upsert_micro_batch, read_feed_stream, start_stream

_BAR_KEY = ("security_id", "hour_start")

# Bars store enough aggregation state to merge late ticks without retaining the raw ticks.
_STORED_BARS_SCHEMA = (
    "security_id string, hour_start timestamp_ntz, n_ticks bigint, open_price double, "
    "high_price double, low_price double, close_price double, open_time timestamp_ntz, "
    "close_time timestamp_ntz, mean_price double, squared_deviations double"
)


def landed_ticks(spark: SparkSession, path: str) -> HourTable:
    """Return the table of valid, deduplicated ticks, partitioned by ``tick_date``."""
    return HourTable(spark, path, TICKS_SCHEMA, "timestamp", "tick_date")


def start_tick_ingest(
    ticks: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Ingest each valid tick once, writing invalid ticks to ``_quarantine/ticks`` under the table.

    Duplicates fall in the same hour as the original, so an anti join against the stored hours
    removes them however late they arrive. This also makes micro-batch replays idempotent.
    """
    target = landed_ticks(ticks.sparkSession, table)
    is_valid = all_not_null("timestamp", "security_id", "ccy_pair") & is_finite("price")

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{table}/_quarantine/ticks/batch={batch_id}"
        batch.filter(~is_valid).write.parquet(quarantine_path, mode="overwrite")
        valid_ticks = batch.filter(is_valid)
        new_ticks = valid_ticks.distinct()
        if not target.is_empty():
            new_ticks = new_ticks.join(
                target.read_near(valid_ticks), target.columns, "left_anti"
            )
        target.append(new_ticks)

    return start_stream(ticks, ingest_batch, table, every)


def bar_table(spark: SparkSession, path: str) -> HourTable:
    """Return the table of hourly bars and their aggregation state, partitioned by ``bar_date``."""
    return HourTable(
        spark, path, _STORED_BARS_SCHEMA, "hour_start", "bar_date", _BAR_KEY
    )


def _aggregate_bars(ticks: DataFrame) -> DataFrame:
    """Aggregate a micro-batch of ticks into one bar per security and hour."""
    return _flatten_open_close(
        ticks.groupBy("security_id", hour_start("timestamp").alias("hour_start")).agg(
            F.expr("count(*) AS n_ticks"),
            F.expr(
                "min(struct(timestamp AS open_time, price AS open_price)) AS opening"
            ),
            F.expr(
                "max(struct(timestamp AS close_time, price AS close_price)) AS closing"
            ),
            F.expr("max(price) AS high_price"),
            F.expr("min(price) AS low_price"),
            F.expr("avg(price) AS mean_price"),
            F.expr("var_pop(price) * count(*) AS squared_deviations"),
        )
    )


def _merge_bars(bars: DataFrame) -> DataFrame:
    """Merge each new bar with the stored one, if any, accounting for between-group variance."""
    weight = "double(min(n_ticks)) * max(n_ticks) / sum(n_ticks)"
    between_sum_sq = f"pow(max(mean_price) - min(mean_price), 2) * {weight}"
    return _flatten_open_close(
        bars.groupBy(*_BAR_KEY).agg(
            F.expr("sum(n_ticks) AS n_ticks"),
            F.expr("min(struct(open_time, open_price)) AS opening"),
            F.expr("max(struct(close_time, close_price)) AS closing"),
            F.expr("max(high_price) AS high_price"),
            F.expr("min(low_price) AS low_price"),
            F.expr("sum(mean_price * n_ticks) / sum(n_ticks) AS mean_price"),
            F.expr(f"sum(squared_deviations) + {between_sum_sq} AS squared_deviations"),
        )
    )


def _flatten_open_close(bars: DataFrame) -> DataFrame:
    return bars.selectExpr("*", "opening.*", "closing.*").drop("opening", "closing")


def start_hourly_bars(
    ticks: DataFrame, table: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each security's hourly bars. Late ticks are merged into bars by event time."""
    target = bar_table(ticks.sparkSession, table)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_micro_batch(target, _aggregate_bars(batch), batch_id, _merge_bars)

    valid_ticks = ticks.filter(
        all_not_null("security_id", "timestamp") & is_finite("price")
    )
    return start_stream(valid_ticks.drop("ccy_pair"), upsert_batch, table, every)


def read_hourly_bars(spark: SparkSession, table: str) -> DataFrame:
    """Read the hourly bars, each with the sample standard deviation of its prices."""
    return (
        bar_table(spark, table)
        .read()
        .selectExpr(
            *_BAR_KEY,
            "n_ticks",
            "open_price",
            "high_price",
            "low_price",
            "close_price",
            "sqrt(try_divide(if(high_price = low_price, 0, squared_deviations), n_ticks - 1))"
            " AS price_stdev",
        )
    )


def stream_tick_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available ticks into a deduplicated, date-partitioned table and return it."""
    table = generate_work_path(spark, "landed-ticks")
    start_tick_ingest(
        read_feed_stream(spark, folder, "price_ticks"), table
    ).awaitTermination()
    return landed_ticks(spark, table).read()


def stream_hourly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available ticks and return the hourly bars."""
    table = generate_work_path(spark, "live-bars")
    start_hourly_bars(
        read_feed_stream(spark, folder, "price_ticks"), table
    ).awaitTermination()
    return read_hourly_bars(spark, table)
