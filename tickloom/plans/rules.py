"""Conversion rule validation, point-in-time lookups, and change impact analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.functions.conversion import Conversion
from tickloom.functions.nulls import all_not_null
from tickloom.functions.numbers import is_finite
from tickloom.operators.latest import get_latest_per_key
from tickloom.plans.adjustment import (
    INPUT_TABLES,
    join_rules,
    match_quotes,
    quoted_prices,
)
from tickloom.sources.rule_files import parse_rule_files
from tickloom.sources.storage import materialize
from tickloom.sources.tables import read_table, read_tables


def audit_rules(ticks: DataFrame, quotes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return row counts and the first failed rule check for each currency pair in any input."""
    rule_counts = rules.groupBy("ccy_pair", "convert_price", "conversion_factor").agg(
        F.count("*").alias("n_rules")
    )
    all_counts = rule_counts
    for count_col, feed in (("n_ticks", ticks), ("n_quotes", quotes)):
        feed_counts = feed.groupBy("ccy_pair").agg(F.count("*").alias(count_col))
        all_counts = all_counts.unionByName(feed_counts, allowMissingColumns=True)
    pair_stats = (
        all_counts.filter(all_not_null("ccy_pair"))
        .groupBy("ccy_pair")
        .agg(
            *(
                F.expr(f"nvl(sum({c}), 0) AS {c}")
                for c in ("n_rules", "n_ticks", "n_quotes")
            ),
            F.expr("count(n_rules) AS n_versions"),
            F.expr("max(convert_price) AS converts"),
            F.expr("max(conversion_factor) AS factor"),
        )
    )
    has_valid_factor = is_finite("factor") & (F.col("factor") != 0)
    status = (
        F.when(F.expr("n_rules = 0"), "no_rule")
        .when(F.expr("n_versions > 1"), "conflicting")
        .when(F.expr("n_rules > 1"), "repeated")
        .when(F.expr("converts IS NULL"), "no_flag")
        .when(F.col("converts") & ~has_valid_factor, "bad_factor")
        .when(F.expr("n_ticks = 0"), "unused")
        .when(F.expr("converts AND n_quotes = 0"), "no_quotes")
        .otherwise("ok")
    )
    return pair_stats.select(
        "ccy_pair", "n_rules", "n_ticks", "n_quotes", status.alias("status")
    )


def get_published_rules(rule_files: DataFrame) -> DataFrame:
    """Return one rule per file and currency pair, keeping the last valid line."""
    valid_lines = parse_rule_files(rule_files).filter("is_valid").drop("is_valid")
    last_lines = get_latest_per_key(valid_lines, ["file_name", "ccy_pair"], ["line_no"])
    return materialize(last_lines.drop("line_no"))


def _with_effective_rule_file(prices: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the latest ``file_name`` published at or before each price's timestamp, or null if none.

    A pure range join would compare every price with every file, so each file is exploded to one
    row per effective day and the day is used as an equi-join key. Later prices have their join key
    clamped to the last publication date.
    """
    effective_days = F.expr(
        "sequence(date(published_at), date(nvl(replaced_at, published_at)))"
    )
    files_by_day = (
        rules.groupBy("published_at")
        .agg(F.max("file_name").alias("file_name"))
        .withColumn(
            "replaced_at", F.lead("published_at").over(Window.orderBy("published_at"))
        )
        .withColumn("day", F.explode(effective_days))
    )
    last_publish_date = rules.selectExpr("date(max(published_at))").scalar()
    prices_with_day = prices.withColumn(
        "price_day", F.least(F.col("timestamp").cast("date"), last_publish_date)
    )
    is_effective = F.expr(
        "price_day = day AND timestamp >= published_at AND nvl(timestamp < replaced_at, true)"
    )
    return prices_with_day.join(files_by_day, is_effective, "left").selectExpr(
        *prices.columns, "file_name"
    )


def _with_effective_rule(prices: DataFrame, rule_files: DataFrame) -> DataFrame:
    rules = get_published_rules(rule_files)
    prices_with_file = _with_effective_rule_file(prices, rules)
    return prices_with_file.join(
        rules.drop("published_at"), ["file_name", "ccy_pair"], "left"
    )


def adjust_by_effective_rules(
    ticks: DataFrame, quotes: DataFrame, rule_files: DataFrame
) -> DataFrame:
    """Adjust each price using its point-in-time rule file. Pairs not in that file have no rule."""
    prices = quoted_prices(ticks.filter(all_not_null("ccy_pair", "timestamp")), quotes)
    prices_with_rules = _with_effective_rule(prices, rule_files)
    return prices_with_rules.select(
        "ccy_pair", "timestamp", "price", "file_name", *Conversion().outcome()
    )


def attribute_price_changes(
    ticks: DataFrame, quotes: DataFrame, rule_files: DataFrame
) -> DataFrame:
    """Decompose each change in the adjusted daily close into price, rule and spot rate effects.

    The close is the last finite adjusted price per security, currency pair and day, using
    point-in-time rules. An unconverted close is treated as having factor 1 and rate 0. A rate
    change caused by enabling or disabling conversion is attributed to the rule.
    """
    series_cols = ["security_id", "ccy_pair"]
    conversion = Conversion()
    ticks_with_quotes = match_quotes(
        ticks.filter(all_not_null(*series_cols, "timestamp")), quotes
    )
    is_converted = conversion.conversion_applied()
    adjusted = _with_effective_rule(ticks_with_quotes, rule_files).select(
        *series_cols,
        F.expr("date(timestamp) AS price_date"),
        "timestamp",
        "price",
        conversion.convert_price().alias("close_price"),
        is_converted.alias("converted"),
        F.when(is_converted, F.col("conversion_factor")).otherwise(1.0).alias("factor"),
        F.when(is_converted, F.col("spot_mid_rate")).otherwise(0.0).alias("rate"),
    )
    valid_prices = adjusted.filter(is_finite("close_price"))
    closes = get_latest_per_key(
        valid_prices, [*series_cols, "price_date"], ["timestamp", "price"]
    )
    series_window = Window.partitionBy(*series_cols).orderBy("price_date")
    return (
        closes.withColumn("before", F.lag(F.struct("*")).over(series_window))
        .filter(all_not_null("before"))
        .selectExpr(
            *series_cols,
            "price_date",
            "before.price_date AS previous_date",
            "close_price",
            "before.close_price AS previous_close",
            "(price - before.price) / before.factor AS price_effect",
            "price / factor - price / before.factor"
            " + if(converted != before.converted, rate - before.rate, 0D) AS rule_effect",
            "if(converted AND before.converted, rate - before.rate, 0D) AS rate_effect",
        )
    )


def get_latest_rules(rule_files: DataFrame) -> DataFrame:
    """Return the rules from the most recently published file that contains a valid rule."""
    rules = get_published_rules(rule_files)
    latest_file = rules.selectExpr(
        "max(struct(published_at, file_name)).file_name"
    ).scalar()
    return rules.filter(F.col("file_name") == latest_file).drop(
        "file_name", "published_at"
    )


def compute_rule_change_impact(
    ticks: DataFrame,
    quotes: DataFrame,
    current_rules: DataFrame,
    proposed_rules: DataFrame,
) -> DataFrame:
    """Count the adjusted prices per pair that the proposed rules would change, break or repair."""
    proposed_aliased = proposed_rules.selectExpr(
        "ccy_pair",
        "convert_price AS proposed_flag",
        "conversion_factor AS proposed_factor",
    )
    old_conversion = Conversion()
    new_conversion = Conversion("proposed_flag", "proposed_factor")
    comparison = (
        join_rules(
            quoted_prices(ticks.filter(all_not_null("ccy_pair")), quotes), current_rules
        )
        .join(proposed_aliased, "ccy_pair", "left")
        .select(
            "ccy_pair",
            old_conversion.convert_price().alias("old_price"),
            new_conversion.convert_price().alias("new_price"),
            old_conversion.insufficient_data().alias("failed"),
            new_conversion.insufficient_data().alias("fails"),
        )
    )
    both_finite = is_finite("old_price") & is_finite("new_price")
    return comparison.groupBy("ccy_pair").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("count_if(NOT (old_price <=> new_price)) AS n_changed"),
        F.expr("count_if(fails AND NOT failed) AS n_broken"),
        F.expr("count_if(failed AND NOT fails) AS n_repaired"),
        F.max(F.when(both_finite, F.expr("abs(new_price - old_price)"))).alias(
            "max_change"
        ),
    )


def load_rule_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every published rule file into typed rules, flagging invalid lines."""
    return parse_rule_files(read_table(spark, input_dir, "rule_files")).drop(
        "published_at"
    )


def rule_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the pairs whose rules are missing, doubled or unusable, before a run."""
    return audit_rules(*read_tables(spark, input_dir, *INPUT_TABLES))


def fx_point_in_time_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Adjust historical prices using the rule file in effect at each price's timestamp."""
    inputs = read_tables(spark, input_dir, "price_ticks", "spot_quotes", "rule_files")
    return adjust_by_effective_rules(*inputs)


def adjusted_price_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attribute each daily change in the adjusted close to the raw price, rule and spot rate."""
    return attribute_price_changes(
        *read_tables(spark, input_dir, "price_ticks", "spot_quotes", "rule_files")
    )


def fx_rule_change_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure the impact of adopting the latest rule file on each pair's adjusted prices."""
    proposed_rules = get_latest_rules(read_table(spark, input_dir, "rule_files"))
    return compute_rule_change_impact(
        *read_tables(spark, input_dir, *INPUT_TABLES), proposed_rules
    )
