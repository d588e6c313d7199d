"""Ingestion checks: typed loads that quarantine invalid rows, and daily feed profiling."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import HOUR, micros_into_period, parse_feed_time
from tickloom.operators.ordered import OrderedGroups, following
from tickloom.plans.deviations import SIDES
from tickloom.sources.parquet import read_parquet
from tickloom.sources.storage import generate_work_path
from tickloom.sources.tables import (
    SNAPSHOTS_SCHEMA,
    TICKS_SCHEMA,
    column_names,
    read_table,
)

# Maps each feed to its (time column, series column, value columns).
_PROFILED_FEEDS = {
    "price_ticks": ("timestamp", "ccy_pair", ("price",)),
    "spot_quotes": ("timestamp", "ccy_pair", ("spot_mid_rate",)),
    "price_snapshots": ("snap_time", "security_id", SIDES),
}


def load_ticks(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load a folder of Parquet price files with mixed timestamp units into a new tick table."""
    read_parquet(spark, folder, TICKS_SCHEMA).write.parquet(table)
    return spark.read.schema(TICKS_SCHEMA).parquet(table)


def parse_text_ticks(text_ticks: DataFrame) -> DataFrame:
    """Parse each tick's timestamp and add a ``status`` of 'ok', 'missing' or 'unreadable'."""
    return text_ticks.select(
        F.col("timestamp").alias("raw_timestamp"),
        parse_feed_time(F.col("timestamp")).alias("timestamp"),
        "security_id",
        "price",
        "ccy_pair",
    ).withColumn(
        "status",
        F.when(all_not_null("timestamp"), "ok")
        .when(F.trim("raw_timestamp") != "", "unreadable")
        .otherwise("missing"),
    )


def load_text_ticks(
    text_ticks: DataFrame, table: str, quarantine_path: str
) -> DataFrame:
    """Write parseable ticks to a new table and the rest to a new quarantine; return all rows."""
    parsed = parse_text_ticks(text_ticks)
    parsed.filter("status = 'ok'").selectExpr(
        *column_names(TICKS_SCHEMA)
    ).write.parquet(table)
    parsed.filter("status != 'ok'").drop("timestamp").write.parquet(quarantine_path)
    return parsed


def judge_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each snapshot: 'ok', or the first validation check that it fails.

    Among valid rows for the same security and hour, the highest by (bid, mid, ask) is 'ok' and the
    remaining duplicates are marked 'repeat'.
    """
    key_columns = ["security_id", "snap_time"]
    failure_reason = (
        F.when(~all_not_null(*key_columns), "no_key")
        .when(micros_into_period(F.col("snap_time"), HOUR) != 0, "off_hour")
        .when(~reduce(operator.and_, map(is_finite, SIDES)), "missing_value")
        .when(F.expr("mid NOT BETWEEN bid AND ask"), "crossed")
    )
    dedup_groups = OrderedGroups(
        snapshots.withColumn("defect", failure_reason), [*key_columns, "defect"], SIDES
    )
    return dedup_groups.with_totals(is_outbid=following(F.lit(True))).selectExpr(
        *key_columns,
        *SIDES,
        "coalesce(defect, if(is_outbid, 'repeat', 'ok')) AS verdict",
    )


def validate_snapshots(snapshots: DataFrame, output_path: str) -> DataFrame:
    """Write ``table=clean`` and ``table=quarantine`` partitions to a new folder; return all rows.

    Both are written in a single pass, so they are committed together.
    """
    classified = judge_snapshots(snapshots).selectExpr(
        "*", "if(verdict = 'ok', 'clean', 'quarantine') AS table"
    )
    classified.write.parquet(output_path, partitionBy=["table", "verdict"])
    output_df = snapshots.sparkSession.read.schema(
        f"{SNAPSHOTS_SCHEMA}, verdict string"
    ).parquet(output_path)
    return output_df.selectExpr("security_id", "snap_time", *SIDES, "verdict")


def profile_feed(
    df: DataFrame, time: str, series_column: str, values: tuple[str, ...]
) -> DataFrame:
    """Count rows, series, missing values and duplicates by day. Null timestamps form one group."""
    is_complete = reduce(operator.and_, map(is_finite, values))
    series_counts = (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy(
            F.col(time).cast("date").alias("feed_date"),
            F.col(series_column).alias("series"),
        )
        .agg(
            F.expr("sum(copies) AS n_rows"),
            F.sum(F.when(is_complete, 0).otherwise(F.col("copies"))).alias(
                "n_missing_values"
            ),
            F.expr("sum(copies - 1) AS n_repeats"),
        )
    )
    return series_counts.groupBy("feed_date").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("count(series) AS n_series"),
        F.expr("sum(if(series IS NULL, n_rows, 0)) AS n_null_series"),
        F.expr("sum(n_missing_values) AS n_missing_values"),
        F.expr("sum(n_repeats) AS n_repeats"),
    )


def load_text_time_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Load the tick feed with string timestamps, quarantining rows that fail to parse."""
    work_path = generate_work_path(spark, "text-ticks")
    text_ticks = read_table(spark, folder, "text_price_ticks")
    return load_text_ticks(
        text_ticks, f"{work_path}/price_ticks.parquet", f"{work_path}/quarantine"
    )


def snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw snapshots into a clean hourly table and a quarantine, with each row's verdict."""
    snapshots = read_table(spark, folder, "price_snapshots")
    return validate_snapshots(
        snapshots, generate_work_path(spark, "validated-snapshots")
    )


def feed_daily_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile ticks, quotes and snapshots by day to catch bad input before downstream jobs run."""
    profiles = (
        profile_feed(read_table(spark, folder, feed), *columns).select(
            F.lit(feed).alias("feed"), "*"
        )
        for feed, columns in _PROFILED_FEEDS.items()
    )
    return reduce(DataFrame.unionByName, profiles)
