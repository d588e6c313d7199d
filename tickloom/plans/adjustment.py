"""Price adjustment: convert each price using its currency pair's rule and latest spot rate."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.conversion import Conversion
from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import DAY, HOUR, elapsed_seconds
from tickloom.operators.asof import asof_join, estimate_asof_sizes
from tickloom.operators.crowding import GroupSizes
from tickloom.sources.delimited import read_csv, read_report, write_csv
from tickloom.sources.parquet import read_parquet
from tickloom.sources.storage import materialize, generate_work_path
from tickloom.sources.tables import (
    QUOTES_SCHEMA,
    RULES_SCHEMA,
    column_names,
    read_table,
    read_tables,
    get_table_path,
)

# A spot quote is valid during [timestamp, timestamp + QUOTE_TTL).
QUOTE_TTL = HOUR

PRICES_SCHEMA = "ccy_pair string, timestamp timestamp_ntz, price double"
ADJUSTED_PRICES_SCHEMA = (
    f"{PRICES_SCHEMA}, new_price double, conversion_applied boolean, insufficient_data boolean, "
    "error_message string"
)
INPUT_TABLES = ("price_ticks", "spot_quotes", "ccy_rules")


def match_quotes(
    rows: DataFrame,
    quotes: DataFrame,
    *,
    time: str = "timestamp",
    max_age: timedelta | None = QUOTE_TTL,
    keep_highest: str | None = None,
    rank_by: Sequence[str] = (),
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """As-of join each row to its pair's latest quote that is less than ``max_age`` old.

    Adds ``quote_time``, ``spot_mid_rate`` and the quote's ``rank_by`` columns. The latest quote is
    used even if its rate is null. Ties are broken by the highest ``rank_by`` values, then the
    highest rate. Pass ``sizes`` from ``estimate_quote_join_sizes`` to skip sampling.
    """
    return asof_join(
        rows,
        quotes.selectExpr(
            "ccy_pair", "timestamp AS quote_time", *rank_by, "spot_mid_rate"
        ),
        by=["ccy_pair"],
        left_time=time,
        right_time="quote_time",
        tolerance=max_age,
        keep_highest=keep_highest,
        sizes=sizes,
    )


def estimate_quote_join_sizes(
    rows: DataFrame, quotes: DataFrame, *, by_day: bool = False
) -> GroupSizes:
    """Estimate group sizes for joining ``rows``, or a subset of them, to unexpired quotes."""
    return estimate_asof_sizes(
        rows.select("ccy_pair", "timestamp"),
        quotes.selectExpr("ccy_pair", "timestamp AS quote_time"),
        by=["ccy_pair"],
        left_time="timestamp",
        right_time="quote_time",
        tolerance=QUOTE_TTL,
        by_day=by_day,
    )


def quoted_prices(
    ticks: DataFrame, quotes: DataFrame, sizes: GroupSizes | None = None
) -> DataFrame:
    """Deduplicate to the highest price per pair and timestamp (nulls included) and join quotes."""
    prices = ticks.select("ccy_pair", "timestamp", "price")
    return match_quotes(prices, quotes, keep_highest="price", sizes=sizes)


def join_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Left join the conversion rules on ``ccy_pair``. A row is repeated for each matching rule.

    No broadcast hint is used. Spark broadcasts the rules if they are below its broadcast threshold,
    and otherwise shuffles and splits the skewed partitions.
    """
    return rows.join(rules.selectExpr(*column_names(RULES_SCHEMA)), "ccy_pair", "left")


def adjust_prices(
    ticks: DataFrame,
    quotes: DataFrame,
    rules: DataFrame,
    *,
    keep_duplicates: bool = False,
    sizes: GroupSizes | None = None,
) -> DataFrame:
    """Convert the highest price per pair and timestamp, recording the reason for any failure.

    ``keep_duplicates`` converts every price instead of only the highest. Pass ``sizes`` from
    ``estimate_quote_join_sizes`` to skip sampling.
    """
    join_quotes = match_quotes if keep_duplicates else quoted_prices
    joined = join_rules(join_quotes(ticks, quotes, sizes=sizes), rules)
    return joined.select("ccy_pair", "timestamp", "price", *Conversion().outcome())


def adjust_ticks(ticks: DataFrame, quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Convert every tick of every security, retaining the quote and conversion factor used."""
    return join_rules(match_quotes(ticks, quotes), rules).select(
        "security_id",
        "ccy_pair",
        "timestamp",
        "price",
        "quote_time",
        "spot_mid_rate",
        "conversion_factor",
        *Conversion().outcome(),
    )


def adjust_snapshots(
    snapshots: DataFrame, ticks: DataFrame, quotes: DataFrame, rules: DataFrame
) -> DataFrame:
    """Convert the bid, mid and ask of each snapshot.

    Snapshots have no currency pair, so it is taken from the security's latest tick at that time.
    """
    with_pairs = asof_join(
        snapshots.filter(all_not_null("security_id", "snap_time")),
        ticks.filter(all_not_null("ccy_pair")).select(
            "security_id", "timestamp", "ccy_pair"
        ),
        by=["security_id"],
        left_time="snap_time",
        right_time="timestamp",
        tolerance=None,
        period=4 * DAY,
    )
    with_quotes = match_quotes(
        materialize(with_pairs.drop("timestamp")), quotes, time="snap_time"
    )
    conversion = Conversion()
    return join_rules(with_quotes, rules).select(
        "security_id",
        "snap_time",
        "ccy_pair",
        *(
            conversion.convert_price(side).alias(f"new_{side}")
            for side in ("bid", "mid", "ask")
        ),
        *conversion.status(),
    )


def read_rules(spark: SparkSession, path: str, separator: str = ",") -> DataFrame:
    """Read rules from a delimited file. The header must have the pair, flag and factor columns."""
    return read_csv(spark, path, RULES_SCHEMA, separator, multiline=True)


def run_price_adjustment(
    spark: SparkSession,
    price_file: str = "data/price_ticks.parquet",
    spot_file: str = "data/spot_quotes.parquet",
    ccy_file: str = "data/ccy_rules.csv",
    output_file: str = "results/adjusted_prices.csv",
    keep_duplicates: bool = False,
    single_part: bool = False,
    ccy_separator: str = ",",
) -> None:
    """Adjust Parquet prices using Parquet quotes and CSV rules; write a semicolon-delimited CSV."""
    adjusted = adjust_prices(
        read_parquet(spark, price_file, PRICES_SCHEMA),
        read_parquet(spark, spot_file, QUOTES_SCHEMA),
        read_rules(spark, ccy_file, ccy_separator),
        keep_duplicates=keep_duplicates,
    )
    write_csv(adjusted, output_file, single_part=single_part)


def write_tick_audit(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Write every adjusted tick, with its quote and factor, to a new audit table."""
    adjusted = adjust_ticks(*read_tables(spark, folder, *INPUT_TABLES))
    adjusted.write.parquet(table)
    return spark.read.schema(adjusted.schema).parquet(table)


def fx_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Run the file-based price adjustment end to end and return the report it wrote.

    The rules are written as CSV alongside the report to record what the run used.
    """
    run_dir = generate_work_path(spark, "adjusted-prices")
    rules_path = f"{run_dir}/ccy_rules.csv"
    report_path = f"{run_dir}/adjusted_prices.csv"
    write_csv(read_table(spark, folder, "ccy_rules"), rules_path, separator=",")
    prices_path = get_table_path(folder, "price_ticks")
    quotes_path = get_table_path(folder, "spot_quotes")
    run_price_adjustment(spark, prices_path, quotes_path, rules_path, report_path)
    return read_report(spark, report_path, ADJUSTED_PRICES_SCHEMA)


def fx_adjusted_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Adjust every tick and write an audit table with the lineage of each adjusted price."""
    return write_tick_audit(spark, folder, generate_work_path(spark, "tick-audit"))


def fx_adjusted_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Convert hourly bid, mid and ask using the currency pair of each security's latest tick."""
    return adjust_snapshots(
        *read_tables(spark, folder, "price_snapshots", *INPUT_TABLES)
    )


def spot_asof_join(spark: SparkSession, folder: str) -> DataFrame:
    """Join each tick to its pair's latest unexpired quote and add the quote's age."""
    return match_quotes(
        *read_tables(spark, folder, "price_ticks", "spot_quotes")
    ).select(
        "security_id",
        "ccy_pair",
        "timestamp",
        "price",
        "quote_time",
        "spot_mid_rate",
        elapsed_seconds(F.col("timestamp"), F.col("quote_time")).alias("age_seconds"),
    )
