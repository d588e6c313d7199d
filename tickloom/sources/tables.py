"""Schemas and readers for market data, stored as one Parquet file or directory per table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import Day, on_days
from tickloom.sources.parquet import (
    list_day_partitions,
    read_day_partitions,
    read_parquet,
)
from tickloom.sources.storage import exists

TICKS_SCHEMA = (
    "timestamp timestamp_ntz, security_id string, price double, ccy_pair string"
)
QUOTES_SCHEMA = "timestamp timestamp_ntz, ccy_pair string, spot_mid_rate double"
RULES_SCHEMA = "ccy_pair string, convert_price boolean, conversion_factor double"
SNAPSHOTS_SCHEMA = (
    "snap_time timestamp_ntz, security_id string, bid double, mid double, ask double"
)

SCHEMAS = {
    "price_ticks": TICKS_SCHEMA,
    "spot_quotes": QUOTES_SCHEMA,
    "ccy_rules": RULES_SCHEMA,
    "price_snapshots": SNAPSHOTS_SCHEMA,
    "text_price_ticks": "timestamp string, security_id string, price double, ccy_pair string",
    "rule_files": "file_name string, published_at timestamp_ntz, content string",
    "spot_revisions": f"{QUOTES_SCHEMA}, received_at timestamp_ntz",
    "snapshot_revisions": f"{SNAPSHOTS_SCHEMA}, received_at timestamp_ntz",
}

# Each feed's timestamp column, and the derived date column it may be partitioned by.
_FEED_TIME_COLUMNS = {
    "price_ticks": ("timestamp", "tick_date"),
    "spot_quotes": ("timestamp", "quote_date"),
    "price_snapshots": ("snap_time", "snap_date"),
}


def column_names(schema: str) -> list[str]:
    """Return the column names in a DDL schema string. Only simple types are supported."""
    return [column.split()[0] for column in schema.split(",")]


def get_table_path(folder: str, name: str) -> str:
    """Return the path of the named table under ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, regardless of the types in individual files."""
    return read_parquet(spark, get_table_path(folder, name), SCHEMAS[name])


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables in the given order."""
    return [read_table(spark, folder, name) for name in names]


def read_feed_days(
    spark: SparkSession, folder: str, feed: str, days: Collection[Day]
) -> DataFrame:
    """Read a feed's rows for ``days``, pruning partitions if the feed is partitioned by date."""
    time, date_col = _FEED_TIME_COLUMNS[feed]
    df = read_day_partitions(
        spark, get_table_path(folder, feed), SCHEMAS[feed], date_col, days
    )
    return df.filter(on_days(time, days)).drop(date_col)


def read_undated_rows(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read a feed's rows that have a null timestamp and therefore no date."""
    (time, date_col), path, subfolders = (
        _FEED_TIME_COLUMNS[feed],
        get_table_path(folder, feed),
        None,
    )
    if list_day_partitions(spark, path, date_col):
        null_partition = f"{date_col}=__HIVE_DEFAULT_PARTITION__"
        subfolders = (
            [null_partition] if exists(spark, f"{path}/{null_partition}") else []
        )
    return read_parquet(spark, path, SCHEMAS[feed], subfolders).filter(F.isnull(time))


def is_partitioned(spark: SparkSession, folder: str, feed: str) -> bool:
    """Return whether a feed is partitioned by date, so reads by day can avoid a full scan."""
    _, date_col = _FEED_TIME_COLUMNS[feed]
    return bool(list_day_partitions(spark, get_table_path(folder, feed), date_col))


def list_feed_days(spark: SparkSession, folder: str, feed: str) -> list[Day]:
    """Return the sorted days present in a feed, without a scan if it is partitioned by date."""
    time, date_col = _FEED_TIME_COLUMNS[feed]
    partitions = list_day_partitions(spark, get_table_path(folder, feed), date_col)
    return partitions or list_days(read_table(spark, folder, feed), time)


def list_days(df: DataFrame, time: str) -> list[Day]:
    """Return the sorted distinct days in a timestamp column, collecting only one row per day."""
    days = df.selectExpr(f"unix_date(date(`{time}`))").distinct()
    return sorted(Day(day) for (day,) in days.collect() if day is not None)
