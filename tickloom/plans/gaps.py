"""Detect gaps and frozen prices in snapshots and measure their impact on rolling windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import (
    DAY,
    HOUR,
    elapsed_seconds,
    interval,
    micros_into_period,
    period_start,
    steps_between,
)
from tickloom.operators.hourly import HourlySeries
from tickloom.operators.ordered import OrderedGroups
from tickloom.operators.rolling import DEFAULT_WINDOW
from tickloom.operators.series import SeriesWindow
from tickloom.plans.series import (
    get_hourly_mids,
    filter_hourly_snapshots,
    build_security_windows,
)
from tickloom.sources.tables import read_table


def audit_contiguity(snapshots: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return rows where the endpoint-based contiguity check disagrees with a per-hour check."""
    key_columns = ["security_id", "snap_time"]
    snapshot_keys = snapshots.filter(all_not_null(*key_columns)).selectExpr(
        *key_columns
    )

    def add_endpoint_check(df: DataFrame, series: SeriesWindow) -> DataFrame:
        window_start = series.lag("snap_time", window - 1)
        return df.withColumns(
            {
                "seq_no": series.place(),
                "span_seconds": elapsed_seconds(F.col("snap_time"), window_start),
                "is_contiguous": series.is_contiguous("snap_time", window),
            }
        )

    time_bucket = period_start("snap_time", 3 * DAY)
    security_groups = OrderedGroups(
        snapshot_keys, ["security_id"], ["snap_time"], spread_by=time_bucket
    )
    # Timestamps with the same offset from the hour form a separate hourly series.
    offset_series = HourlySeries("security_id", "phase", time="snap_time")
    hourly_completeness = (
        snapshot_keys.distinct()
        .withColumn("phase", micros_into_period(F.col("snap_time"), HOUR))
        .select(*key_columns, offset_series.has_hours(window).alias("hours_complete"))
    )
    return (
        security_groups.with_trailing(window, add_endpoint_check)
        .join(hourly_completeness, key_columns)
        .filter("is_contiguous != hours_complete")
        .selectExpr(
            "security_id",
            "seq_no",
            "snap_time",
            "span_seconds",
            "is_contiguous",
            "hours_complete",
        )
    )


def find_gaps(snapshots: DataFrame, window: int = DEFAULT_WINDOW) -> DataFrame:
    """Return each run of missing hours and the end time of the first complete window after it."""
    series = build_security_windows()
    one_hour = interval(HOUR)
    gap_events = (
        filter_hourly_snapshots(snapshots)
        .select("security_id", "snap_time")
        .distinct()
        .withColumns(
            {
                "gap_start": series.lag("snap_time") + one_hour,
                "recovers": series.has_hours(window) & ~series.has_hours(window + 1),
            }
        )
        .filter("gap_start < snap_time OR recovers")
    )
    descending_window = Window.partitionBy("security_id").orderBy(F.desc("snap_time"))
    recovered_at = F.expr("min(if(recovers, snap_time, NULL))").over(descending_window)
    resumed_at = F.col("snap_time")
    return gap_events.select(
        "security_id",
        "gap_start",
        (resumed_at - one_hour).alias("gap_end"),
        steps_between(resumed_at, F.col("gap_start"), HOUR).alias("n_hours"),
        recovered_at.alias("recovered_at"),
    ).filter("n_hours > 0")


def find_frozen_runs(
    snapshots: DataFrame, min_hours: int = 6, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Find maximal runs of at least ``min_hours`` consecutive hours with an unchanged mid price."""
    series = build_security_windows()
    is_unchanged = series.has_hours(2) & (F.col("mid") == series.lag("mid"))
    return (
        get_hourly_mids(snapshots)
        .withColumn("changed_at", F.when(~is_unchanged, F.col("snap_time")))
        .withColumn("run_start", series.so_far(F.max("changed_at")))
        .withColumn(
            "n_hours", steps_between(F.col("snap_time"), F.col("run_start"), HOUR) + 1
        )
        .filter(F.col("n_hours") >= min_hours)
        .groupBy("security_id", "run_start")
        .agg(
            F.expr("max(snap_time) AS run_end"),
            F.expr("max(n_hours) AS n_hours"),
            F.expr("max(mid) AS mid"),
        )
        .withColumn(
            "n_flat_windows", F.greatest(F.col("n_hours") - (window - 1), F.lit(0))
        )
    )


def compute_gap_filled_stdevs(
    snapshots: DataFrame, fill_hours: int = 3, window: int = DEFAULT_WINDOW
) -> DataFrame:
    """Compute rolling stdevs after forward-filling mid prices up to ``fill_hours`` into a gap."""
    series = build_security_windows()
    missing_hours = (
        steps_between(series.lead("snap_time"), F.col("snap_time"), HOUR) - 1
    )
    filled = (
        get_hourly_mids(snapshots)
        .withColumn("n_missing", missing_hours)
        .selectExpr(
            "*",
            f"explode(sequence(0, least(nvl(n_missing, 0), {fill_hours:d}))) AS age",
        )
        .selectExpr(
            "security_id",
            "snap_time + age * INTERVAL 1 HOUR AS snap_time",
            "mid",
            "age > 0 AS is_filled",
        )
    )
    running_counts = filled.withColumn(
        "filled_so_far", series.so_far(F.count_if("is_filled"))
    ).selectExpr("*", "filled_so_far - int(is_filled) AS filled_before")
    n_filled = F.col("filled_so_far") - series.lag("filled_before", window - 1)
    with_fill_counts = running_counts.select(
        *filled.columns,
        F.when(series.has_hours(window), n_filled.cast("int")).alias("n_filled"),
    )
    return series.with_stdev(with_fill_counts, "mid", window, "mid_stdev")


def contiguity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find snapshots where duplicate or off-hour rows make the report's contiguity check wrong."""
    return audit_contiguity(read_table(spark, folder, "price_snapshots"))


def snapshot_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """List each security's gaps and when its rolling stdev became available again."""
    return find_gaps(read_table(spark, folder, "price_snapshots"))


def frozen_snapshot_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find runs of unchanged mid prices, which bias the standard deviation toward zero."""
    return find_frozen_runs(read_table(spark, folder, "price_snapshots"))


def rolling_stdev_gap_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill short gaps so that one missing hour does not null out the next 19 stdevs."""
    return compute_gap_filled_stdevs(read_table(spark, folder, "price_snapshots"))
