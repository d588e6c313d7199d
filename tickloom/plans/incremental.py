"""Load result tables incrementally in batches of days, so that an interrupted job can resume."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.times import (
    DAY,
    HOUR,
    Day,
    interval,
    on_days,
    add_lookback_days,
)
from tickloom.operators.checks import require_positive
from tickloom.operators.rolling import DEFAULT_WINDOW
from tickloom.plans.adjustment import (
    ADJUSTED_PRICES_SCHEMA,
    QUOTE_TTL,
    adjust_prices,
    estimate_quote_join_sizes,
)
from tickloom.plans.deviations import DEVIATIONS, snapshot_deviations
from tickloom.sources.storage import generate_work_path
from tickloom.sources.stored import DayTable
from tickloom.sources.tables import (
    is_partitioned,
    list_feed_days,
    read_feed_days,
    read_table,
    read_undated_rows,
)

# Number of subsequent days that a quote or snapshot can affect.
QUOTE_LOOKBACK_DAYS = math.ceil(QUOTE_TTL / DAY)
SNAPSHOT_LOOKBACK_DAYS = math.ceil((DEFAULT_WINDOW - 1) * HOUR / DAY)

_MAX_DAYS_PER_RUN = 31


def adjusted_price_table(spark: SparkSession, path: str) -> DayTable:
    """Return the adjusted price table, partitioned by ``price_date``."""
    key_columns = ["ccy_pair", "timestamp"]
    return DayTable(
        spark, path, ADJUSTED_PRICES_SCHEMA, "timestamp", "price_date", key_columns
    )


def deviation_table(spark: SparkSession, path: str) -> DayTable:
    """Return the rolling standard deviation table, partitioned by ``snap_date``."""
    return DayTable(
        spark, path, DEVIATIONS, "snap_time", "snap_date", ["security_id", "snap_time"]
    )


def filter_quotes_for_days(quotes: DataFrame, days: Sequence[Day]) -> DataFrame:
    """Return the quotes on ``days``, plus prior-day quotes that are still valid at midnight."""
    with_expiry = quotes.withColumn("expiry", F.col("timestamp") + interval(QUOTE_TTL))
    return with_expiry.filter(
        on_days("timestamp", days) | on_days("expiry", days)
    ).drop("expiry")


def _get_closed_days(days: set[Day]) -> set[Day]:
    """Return all days but the latest, which may be incomplete. Future dates are ignored."""
    max_valid_day = Day.of(date.today()) + 1
    return set(sorted(day for day in days if day <= max_valid_day)[:-1])


def _process_pending_days(
    table: DayTable,
    available_days: Iterable[Day],
    compute_batches: Callable[[list[list[Day]]], Iterator[DataFrame]],
    through: Day | None,
    rerun: Iterable[Day],
    days_per_run: int | None,
) -> list[Day]:
    """Process the pending days in batches and return the days written.

    ``compute_batches`` takes the days of every batch and yields one DataFrame per batch.
    """
    eligible_days = {day for day in available_days if through is None or day <= through}
    closed_days = (
        eligible_days if through is not None else _get_closed_days(eligible_days)
    )
    pending = sorted((eligible_days - table.finished_days()) | set(rerun))
    if (
        days_per_run is None
    ):  # By default, an interruption loses at most half of the work.
        days_per_run = max(1, min(_MAX_DAYS_PER_RUN, math.ceil(len(pending) / 2)))
    require_positive(days_per_run=days_per_run)
    batches = [
        pending[start : start + days_per_run]
        for start in range(0, len(pending), days_per_run)
    ]
    for days, batch_df in zip(batches, compute_batches(batches)):
        table.fill_days(days, batch_df, closed_days)
    return pending


def adjust_new_days(
    spark: SparkSession,
    folder: str,
    table: str,
    through: Day | None = None,
    rerun: Iterable[Day] = (),
    days_per_run: int | None = None,
) -> list[Day]:
    """Adjust prices for the pending days and write them to a date-partitioned table.

    ``through`` is the last day with complete tick data. If omitted, the latest day is written but
    not marked finished. Days in ``rerun`` are overwritten even if finished. Ticks with a null
    timestamp have no partition and are written to ``_set_aside/ticks`` under the table path.
    """
    rules = read_table(spark, folder, "ccy_rules")

    def read_feeds(days: list[Day]) -> tuple[DataFrame, DataFrame]:
        ticks = read_feed_days(spark, folder, "price_ticks", days)
        quotes = read_feed_days(
            spark, folder, "spot_quotes", add_lookback_days(days, QUOTE_LOOKBACK_DAYS)
        )
        return ticks, filter_quotes_for_days(quotes, days)

    def adjust_batches(batches: list[list[Day]]) -> Iterator[DataFrame]:
        sizes = None
        if not any(
            is_partitioned(spark, folder, feed)
            for feed in ("price_ticks", "spot_quotes")
        ):
            # Sample once for all batches, since each sample requires a full scan of the feeds.
            sizes = estimate_quote_join_sizes(
                *read_feeds([day for days in batches for day in days]), by_day=True
            )
        for days in batches:
            yield adjust_prices(
                *read_feeds(days), rules, sizes=sizes.on(days) if sizes else None
            )

    undated_ticks = read_undated_rows(spark, folder, "price_ticks")
    undated_ticks.write.parquet(f"{table}/_set_aside/ticks", mode="overwrite")
    available_days = list_feed_days(spark, folder, "price_ticks")
    price_table = adjusted_price_table(spark, table)
    return _process_pending_days(
        price_table, available_days, adjust_batches, through, rerun, days_per_run
    )


def backfill_deviations(
    spark: SparkSession,
    folder: str,
    table: str,
    through: Day | None = None,
    rerun: Iterable[Day] = (),
    days_per_run: int | None = None,
) -> list[Day]:
    """Compute rolling stdevs for the pending days and write them to a date-partitioned table.

    ``through`` is the last day with complete snapshot data. If omitted, the latest day is written
    but not marked finished. Days in ``rerun`` are overwritten even if finished. Windows span day
    and batch boundaries.
    """

    def compute_batch(days: list[Day]) -> DataFrame:
        input_days = add_lookback_days(days, SNAPSHOT_LOOKBACK_DAYS)
        history = read_feed_days(spark, folder, "price_snapshots", input_days)
        return snapshot_deviations(history).filter(on_days("snap_time", days))

    available_days = list_feed_days(spark, folder, "price_snapshots")
    stdev_table = deviation_table(spark, table)
    return _process_pending_days(
        stdev_table,
        available_days,
        partial(map, compute_batch),
        through,
        rerun,
        days_per_run,
    )


def fx_incremental_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust prices for all days in batches and return the resulting table."""
    table_path = generate_work_path(spark, "daily-prices")
    adjust_new_days(spark, folder, table_path)
    return adjusted_price_table(spark, table_path).read()


def rolling_stdev_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill rolling stdevs over the full history and return the resulting table."""
    table_path = generate_work_path(spark, "daily-deviations")
    backfill_deviations(spark, folder, table_path)
    return deviation_table(spark, table_path).read()
