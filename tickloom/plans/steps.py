"""Individual steps of the two main jobs, run over full tables for debugging results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.conversion import Conversion, scale_offset_round
from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import (
    DAY,
    HOUR,
    elapsed_seconds,
    hour_start,
    interval,
    parse_bound,
    parse_feed_time,
    period_start,
)
from tickloom.operators.interval import interval_join
from tickloom.operators.latest import get_latest_per_key
from tickloom.operators.ordered import OrderedGroups, place
from tickloom.operators.rolling import (
    DEFAULT_WINDOW,
    rolling_stdev,
    apply_rolling_window,
)
from tickloom.plans.adjustment import (
    INPUT_TABLES,
    PRICES_SCHEMA,
    QUOTE_TTL,
    join_rules,
    match_quotes,
    quoted_prices,
)
from tickloom.plans.deviations import (
    LOOKBACK_DAYS,
    REPORT_END,
    REPORT_START,
    SIDES,
    read_snapshots,
    snapshot_deviations,
)
from tickloom.sources.delimited import read_report, write_csv
from tickloom.sources.parquet import read_parquet
from tickloom.sources.storage import materialize, generate_work_path
from tickloom.sources.tables import (
    TICKS_SCHEMA,
    read_table,
    read_tables,
    get_table_path,
)

_PARTITION_COLUMNS = ["security_id"]
_ORDER_COLUMNS = ["snap_time", *SIDES]


def loaded_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Load ticks as the file-based jobs do, converting physical types to the tick schema."""
    return read_parquet(spark, get_table_path(folder, "price_ticks"), TICKS_SCHEMA)


def loaded_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load the three tick columns used by the price adjustment."""
    return read_parquet(spark, get_table_path(folder, "price_ticks"), PRICES_SCHEMA)


def exported_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Export the snapshots as a semicolon-separated report and read it back."""
    snapshots = read_table(spark, folder, "price_snapshots")
    report_path = generate_work_path(spark, "snapshot-export")
    write_csv(snapshots, report_path)
    return read_report(spark, report_path, snapshots.schema)


def parsed_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw timestamp in the text feed with its parsed timezone-naive value."""
    raw_timestamp = F.col("timestamp")
    feed = read_table(spark, folder, "text_price_ticks")
    return feed.select(
        raw_timestamp.alias("raw_timestamp"),
        parse_feed_time(raw_timestamp).alias("timestamp"),
    )


def quote_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exclusive lower bound of each tick's quote lookback window."""
    fresh_after = (F.col("timestamp") - interval(QUOTE_TTL)).alias("fresh_after")
    return read_table(spark, folder, "price_ticks").select(
        "ccy_pair", "timestamp", fresh_after
    )


def last_quote_of_each_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest quote per currency pair and clock hour, breaking ties by highest rate."""
    quotes = read_table(spark, folder, "spot_quotes").filter(
        all_not_null("ccy_pair", "timestamp")
    )
    hourly_quotes = quotes.select(
        "ccy_pair",
        hour_start("timestamp").alias("hour_start"),
        F.col("timestamp").alias("quote_time"),
        "spot_mid_rate",
    )
    return get_latest_per_key(hourly_quotes, ["hour_start", "ccy_pair"], ["quote_time"])


def daily_highs_with_live_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Join each currency pair's daily high tick to all quotes valid at its timestamp."""
    ticks, quotes = read_tables(spark, folder, "price_ticks", "spot_quotes")
    ticks_with_date = ticks.selectExpr(
        "ccy_pair", "date(timestamp) AS tick_date", "price", "timestamp"
    )
    return interval_join(
        materialize(
            get_latest_per_key(
                ticks_with_date, ["ccy_pair", "tick_date"], ["price", "timestamp"]
            )
        ),
        quotes.selectExpr("ccy_pair", "timestamp AS quote_time", "spot_mid_rate"),
        by=["ccy_pair"],
        left_time="timestamp",
        right_time="quote_time",
        tolerance=QUOTE_TTL,
    )


def prices_with_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the price and quote the adjustment uses for each currency pair and timestamp."""
    return quoted_prices(*read_tables(spark, folder, "price_ticks", "spot_quotes"))


def ticks_with_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Join each tick to all conversion rules for its currency pair."""
    return join_rules(*read_tables(spark, folder, "price_ticks", "ccy_rules"))


def _build_conversion_step(
    spark: SparkSession, folder: str, column_name: str, expr: Column
) -> DataFrame:
    ticks, quotes, rules = read_tables(spark, folder, *INPUT_TABLES)
    inputs = join_rules(match_quotes(ticks.drop("security_id"), quotes), rules)
    return inputs.drop("quote_time").withColumn(column_name, expr)


def formula_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the conversion formula to every tick, whether or not its rule requires conversion."""
    formula = scale_offset_round(
        F.col("price"), F.col("conversion_factor"), F.col("spot_mid_rate")
    )
    return _build_conversion_step(spark, folder, "formula_price", formula)


def new_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tick's adjusted price with its conversion rule and spot rate."""
    return _build_conversion_step(
        spark, folder, "new_price", Conversion().convert_price()
    )


def applied_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tick's ``conversion_applied`` flag with its conversion rule and spot rate."""
    is_applied = Conversion().conversion_applied()
    return _build_conversion_step(spark, folder, "conversion_applied", is_applied)


def insufficiency_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tick's ``insufficient_data`` flag with its conversion rule and spot rate."""
    return _build_conversion_step(
        spark, folder, "insufficient_data", Conversion().insufficient_data()
    )


def failure_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tick's error message, if any, with its conversion rule and spot rate."""
    return _build_conversion_step(
        spark, folder, "error_message", Conversion().error_message()
    )


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshots in the default report range and its lookback period."""
    start = parse_bound(REPORT_START) - LOOKBACK_DAYS * DAY
    end = parse_bound(REPORT_END)
    return read_snapshots(spark, get_table_path(folder, "price_snapshots"), start, end)


def reported_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Read the snapshots in the default report range."""
    start = parse_bound(REPORT_START)
    end = parse_bound(REPORT_END)
    return read_snapshots(spark, get_table_path(folder, "price_snapshots"), start, end)


def _read_ordered_snapshots(spark: SparkSession, folder: str) -> OrderedGroups:
    snapshots = read_table(spark, folder, "price_snapshots")
    time_bucket = period_start("snap_time", 3 * DAY)
    return OrderedGroups(
        snapshots,
        _PARTITION_COLUMNS,
        _ORDER_COLUMNS,
        spread_by=time_bucket,
        nulls_last=True,
    )


def numbered_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Add a per-security sequence number to each snapshot."""
    return _read_ordered_snapshots(spark, folder).with_totals(seq_no=place())


def window_starts(spark: SparkSession, folder: str) -> DataFrame:
    """Add the start time of each snapshot's rolling window, or null if it is incomplete."""
    return _read_ordered_snapshots(spark, folder).with_trailing(
        DEFAULT_WINDOW,
        lambda df, series: df.withColumn(
            "window_start", series.lag("snap_time", DEFAULT_WINDOW - 1)
        ),
    )


def window_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duration of each snapshot's rolling window in seconds."""
    span = elapsed_seconds(F.col("snap_time"), F.col("window_start")).alias(
        "span_seconds"
    )
    return window_starts(spark, folder).select("security_id", "snap_time", span)


def contiguity_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each snapshot's rolling window passes the contiguity check."""
    return apply_rolling_window(
        read_table(spark, folder, "price_snapshots"),
        _PARTITION_COLUMNS,
        _ORDER_COLUMNS,
        DEFAULT_WINDOW,
        (DEFAULT_WINDOW - 1) * HOUR,
        lambda df, series: df.withColumn(
            "is_contiguous", series.is_contiguous("snap_time", DEFAULT_WINDOW)
        ),
    )


def ungated_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling standard deviations without nulling out non-contiguous windows."""
    return rolling_stdev(
        read_table(spark, folder, "price_snapshots"),
        _PARTITION_COLUMNS,
        "snap_time",
        SIDES,
    )


def gated_deviations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute rolling standard deviations over all dates, with the contiguity check applied."""
    return snapshot_deviations(read_table(spark, folder, "price_snapshots"))


def sorted_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the snapshots by the window partition and order columns, with nulls last."""
    snapshots = read_table(spark, folder, "price_snapshots")
    return snapshots.orderBy(
        *map(F.asc_nulls_last, [*_PARTITION_COLUMNS, *_ORDER_COLUMNS])
    )
