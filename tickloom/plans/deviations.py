"""Gap-aware rolling standard deviations of each security's raw bid, mid and ask."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import (
    DAY,
    HOUR,
    Day,
    hour_ceiling,
    interval,
    parse_bound,
    time_literal,
)
from tickloom.operators.checks import require_positive
from tickloom.operators.crowding import GroupSizes
from tickloom.operators.rolling import (
    DEFAULT_WINDOW,
    contiguous_rolling_stdev,
    estimate_rolling_sizes,
    with_contiguous_stdevs,
    apply_rolling_window,
)
from tickloom.operators.series import SeriesWindow
from tickloom.sources.delimited import read_report, write_csv
from tickloom.sources.parquet import read_day_partitions
from tickloom.sources.storage import generate_work_path
from tickloom.sources.tables import SNAPSHOTS_SCHEMA, get_table_path

# Default report range and lookback period.
REPORT_START = "2021-11-20 00:00:00"
REPORT_END = "2021-11-23 09:00:00"
LOOKBACK_DAYS = 7

# Default date partition column for snapshots.
DATE_COLUMN = "snap_date"

SIDES = ("bid", "mid", "ask")
STDEVS = tuple(f"{side}_stdev" for side in SIDES)
DEVIATIONS = (
    "security_id string, snap_time timestamp_ntz, is_contiguous boolean, "
    "bid_stdev double, mid_stdev double, ask_stdev double"
)


def filter_snapshots_by_time(
    snapshots: DataFrame, start: datetime, end: datetime, date_column: str = DATE_COLUMN
) -> DataFrame:
    """Return the snapshots between ``start`` and ``end``, inclusive.

    Spark does not push TIMESTAMP_NTZ filters down to Parquet row groups, so ``date_column``, if
    present, is used for partition pruning and then dropped.
    """
    if date_column in snapshots.columns:
        in_range = (
            f"`{date_column}` BETWEEN DATE '{Day.of(start)}' AND DATE '{Day.of(end)}'"
        )
        snapshots = snapshots.filter(in_range).drop(date_column)
    return snapshots.filter(
        F.col("snap_time").between(time_literal(start), time_literal(end))
    )


def read_snapshots(
    spark: SparkSession,
    path: str,
    start: datetime,
    end: datetime,
    date_column: str = DATE_COLUMN,
) -> DataFrame:
    """Read the snapshots from ``start`` to ``end``, pruning date partitions if there are any."""
    days = range(Day.of(start), Day.of(end) + 1)
    snapshots = read_day_partitions(spark, path, SNAPSHOTS_SCHEMA, date_column, days)
    return filter_snapshots_by_time(snapshots, start, end, date_column)


def snapshot_deviations(
    snapshots: DataFrame,
    window: int = DEFAULT_WINDOW,
    *,
    sort: bool = False,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Compute standard deviations over each snapshot's trailing ``window`` rows, if contiguous."""
    stdevs = contiguous_rolling_stdev(
        snapshots, ["security_id"], "snap_time", SIDES, window, sort=sort, sizes=sizes
    )
    return stdevs.select("security_id", "snap_time", "is_contiguous", *STDEVS)


def estimate_stdev_sizes(snapshots: DataFrame) -> GroupSizes:
    """Estimate group sizes for the default window, reusable for any subset of ``snapshots``."""
    return estimate_rolling_sizes(
        snapshots, ["security_id"], "snap_time", (DEFAULT_WINDOW - 1) * HOUR
    )


def _validate_range(
    start: str | datetime, end: str | datetime, lookback_days: int, window: int
) -> tuple[datetime, datetime, timedelta]:
    first, last = parse_bound(start), parse_bound(end)
    require_positive(window=window)
    if last < first:
        raise ValueError(f"the end, {last}, is before the start, {first}")
    if lookback_days < 0:
        raise ValueError(f"lookback days must not be negative, not {lookback_days}")
    return first, last, min(lookback_days * DAY, first - datetime.min)


def _get_lookback_start(first: datetime, lookback: timedelta, window: int) -> datetime:
    """Return the earliest timestamp to read. Any window extending further back has a gap."""
    return first - min(lookback, (window - 1) * HOUR)


def build_stdev_report(
    snapshots: DataFrame,
    start: str | datetime = REPORT_START,
    end: str | datetime = REPORT_END,
    lookback_days: int = LOOKBACK_DAYS,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Return rolling standard deviations from ``start`` to ``end``, sorted by security and time.

    Windows may use up to ``lookback_days`` of earlier history. Missing hours produce no row.
    """
    first, last, lookback = _validate_range(start, end, lookback_days, window)
    history = filter_snapshots_by_time(
        snapshots, _get_lookback_start(first, lookback, window), last
    )
    return filter_snapshots_by_time(
        snapshot_deviations(history, window, sort=True), first, last
    )


def build_stdev_grid(
    snapshots: DataFrame,
    start: str | datetime = REPORT_START,
    end: str | datetime = REPORT_END,
    lookback_days: int = LOOKBACK_DAYS,
    window: int = DEFAULT_WINDOW,
) -> DataFrame:
    """Return each security's latest contiguous window as of every whole hour in the range."""
    first, last, lookback = _validate_range(start, end, lookback_days, window)
    history = filter_snapshots_by_time(snapshots, first - lookback, last).filter(
        all_not_null("security_id")
    )
    first_hour = time_literal(first + (datetime.min - first) % HOUR)

    def add_window_stats(df: DataFrame, series: SeriesWindow) -> DataFrame:
        numbered = df.withColumn("place", series.place())
        window_stats = F.when(
            F.col("is_contiguous"), F.struct("snap_time", "place", *STDEVS)
        )
        stdevs = with_contiguous_stdevs(numbered, series, "snap_time", SIDES, window)
        return stdevs.withColumn("found", window_stats)

    windows = apply_rolling_window(
        history,
        ["security_id"],
        ["snap_time", *SIDES],
        window,
        (window - 1) * HOUR,
        add_window_stats,
    )
    # Each window is effective from its end time, rounded up to the hour, until it is superseded.
    latest_per_hour = (
        windows.withColumn(
            "since", F.greatest(hour_ceiling("found.snap_time"), first_hour)
        )
        .groupBy("security_id", "since")
        .agg(F.max("found").alias("found"))
    )
    security_window = Window.partitionBy("security_id").orderBy("since")
    is_first = F.row_number().over(security_window) == 1
    effective_ranges = latest_per_hour.withColumns(
        {
            "from_hour": F.when(is_first, first_hour).otherwise(F.col("since")),
            "to_hour": F.least(
                F.lead("since").over(security_window) - interval(HOUR),
                time_literal(last),
            ),
        }
    )
    return (
        effective_ranges.filter("from_hour <= to_hour")
        .withColumn(
            "grid_time", F.explode(F.sequence("from_hour", "to_hour", interval(HOUR)))
        )
        .withColumn("found", F.expr("if(grid_time >= since, found, NULL)"))
        .selectExpr(
            "security_id",
            "grid_time",
            "found.snap_time AS window_end",
            "found.snap_time <=> grid_time AS is_current",
            *(f"found.{name}" for name in STDEVS),
        )
    )


def run_rolling_stdev(
    spark: SparkSession,
    input_file: str = "data/price_snapshots.parquet",
    output_file: str = "results/rolling_stdev.csv",
    start_date: str = REPORT_START,
    end_date: str = REPORT_END,
    lookback_days: int = LOOKBACK_DAYS,
    rolling_window: int = DEFAULT_WINDOW,
    date_column: str = DATE_COLUMN,
    single_part: bool = False,
) -> None:
    """Read Parquet snapshots and write a sorted, semicolon-delimited rolling stdev report."""
    first, last, lookback = _validate_range(
        start_date, end_date, lookback_days, rolling_window
    )
    lookback_start = _get_lookback_start(first, lookback, rolling_window)
    history = read_snapshots(spark, input_file, lookback_start, last, date_column)
    report = filter_snapshots_by_time(
        snapshot_deviations(history, rolling_window, sort=True), first, last
    )
    write_csv(report, output_file, single_part=single_part)


def rolling_stdev_report(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Run the rolling stdev job end to end and read back its report.

    ``options`` are passed to ``run_rolling_stdev``.
    """
    report_path = f"{generate_work_path(spark, 'rolling-stdev')}/rolling_stdev.csv"
    run_rolling_stdev(
        spark, get_table_path(folder, "price_snapshots"), report_path, **options
    )
    return read_report(spark, report_path, DEVIATIONS)


def rolling_stdev_custom_range(
    spark: SparkSession,
    folder: str,
    start_date: str = "2021-11-2 00:00:00",
    end_date: str = "2021-11-29 23:00:00",
    lookback_days: int = 0,
    rolling_window: int = 6,
) -> DataFrame:
    """Run the rolling stdev job over four weeks with a six-hour window and no lookback."""
    return rolling_stdev_report(
        spark,
        folder,
        start_date=start_date,
        end_date=end_date,
        lookback_days=lookback_days,
        rolling_window=rolling_window,
    )


def rolling_stdev_hourly_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return stdevs for every security and report hour, using the latest contiguous window."""
    first = parse_bound(REPORT_START) - LOOKBACK_DAYS * DAY
    last = parse_bound(REPORT_END)
    return build_stdev_grid(
        read_snapshots(spark, get_table_path(folder, "price_snapshots"), first, last)
    )
