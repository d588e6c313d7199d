"""Diagnostics for late revisions and for data quality issues the price adjustment cannot flag."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.numbers import is_finite
from tickloom.functions.times import elapsed_seconds
from tickloom.plans.adjustment import INPUT_TABLES, adjust_ticks
from tickloom.plans.rules import audit_rules
from tickloom.sources.storage import materialize
from tickloom.sources.tables import read_table, read_tables

# Code point offset from ASCII letters to their Unicode full-width forms.
_FULL_WIDTH_OFFSET = 0xFEE0


def _normalize_pair(pair_column: str) -> Column:
    """Normalize a currency pair to uppercase ASCII, removing whitespace and punctuation."""
    full_width = "".join(
        chr(ord(letter) + _FULL_WIDTH_OFFSET) for letter in string.ascii_letters
    )
    uppercased = F.upper(F.translate(pair_column, full_width, string.ascii_letters))
    return F.regexp_replace(uppercased, r"[\s\p{Z}\p{P}]", "")


def find_misspelt_pairs(
    ticks: DataFrame, quotes: DataFrame, rules: DataFrame
) -> DataFrame:
    """Find pairs in the feeds that match a rule (``rule_pair``) only after normalization.

    Affected ticks are left unconverted and unflagged, and affected quotes go unused.
    ``misspelt_in`` identifies which side differs from ``intended_pair``: 'feed', 'rule' or 'both'.
    ``is_converted`` indicates whether the rule requires conversion.
    """
    rule_pairs = rules.groupBy(F.col("ccy_pair").alias("rule_pair")).agg(
        F.expr("bool_or(convert_price IS TRUE) AS is_converted")
    )
    misspelt_in = "if(rule_pair = intended_pair, 'feed', if(ccy_pair = intended_pair, 'rule', 'both'))"
    return (
        audit_rules(ticks, quotes, rules)
        .filter("n_rules = 0")
        .withColumn("intended_pair", _normalize_pair("ccy_pair"))
        .join(
            rule_pairs.withColumn("intended_pair", _normalize_pair("rule_pair")),
            "intended_pair",
        )
        .selectExpr(
            "ccy_pair",
            "rule_pair",
            "intended_pair",
            f"{misspelt_in} AS misspelt_in",
            "is_converted",
            "n_ticks",
            "n_quotes",
        )
    )


def find_misfiled_ticks(ticks: DataFrame, min_share: float = 0.9) -> DataFrame:
    """Find ticks whose currency pair differs from their security's dominant pair.

    A dominant pair accounts for at least ``min_share`` of the security's ticks. Mismatched ticks
    are converted with the wrong rule and rate. Spelling variants count as the same pair.
    """
    keyed_ticks = ticks.filter(all_not_null("security_id", "ccy_pair"))
    dominant_pairs = (
        keyed_ticks.groupBy("security_id", "ccy_pair")
        .count()
        .groupBy("security_id", _normalize_pair("ccy_pair").alias("usual_pair"))
        .agg(F.expr("sum(count) AS n_ticks"))
        .groupBy("security_id")
        .agg(
            F.expr("max(struct(n_ticks, usual_pair)).usual_pair AS usual_pair"),
            F.expr("max(n_ticks) / sum(n_ticks) AS usual_share"),
        )
        .filter(F.col("usual_share") >= min_share)
    )
    dominant_pair = F.col("usual_pair")
    return (
        keyed_ticks.join(materialize(dominant_pairs), "security_id")
        .filter(
            (F.col("ccy_pair") != dominant_pair)
            & (_normalize_pair("ccy_pair") != dominant_pair)
        )
        .selectExpr(
            "security_id", "timestamp", "price", "ccy_pair", "usual_pair", "usual_share"
        )
    )


def compute_rounding_losses(adjusted_ticks: DataFrame) -> DataFrame:
    """Summarize the rounding error in converted prices for each currency pair.

    ``n_swamped`` counts prices whose contribution to the new price is below the rounding error,
    which suggests the pair's conversion factor is too large. Zero prices contribute nothing
    regardless of the factor and are counted in ``n_zero`` instead.
    """
    converted = adjusted_ticks.filter(
        F.col("conversion_applied") & is_finite("new_price")
    )
    return (
        converted.selectExpr("*", "try_divide(price, conversion_factor) AS points")
        .selectExpr("*", "abs(new_price - (points + spot_mid_rate)) AS error")
        .groupBy("ccy_pair")
        .agg(
            F.expr("count(*) AS n_converted"),
            F.expr("count_if(price = 0) AS n_zero"),
            F.expr("count_if(price != 0 AND abs(points) < error) AS n_swamped"),
            F.expr("avg(abs(points)) AS mean_points"),
            F.expr("avg(error) AS mean_error"),
        )
    )


def count_revision_arrivals(
    revisions: DataFrame, time: str, wait_hours: Sequence[int] = (1, 6, 24, 48, 72)
) -> DataFrame:
    """Count the revisions received by each ``wait_hours`` cutoff after their event date ends."""
    day_end = F.date_add(F.col(time).cast("date"), 1).cast("timestamp_ntz")
    delays = revisions.filter(all_not_null(time, "received_at")).select(
        F.ceil(elapsed_seconds(F.col("received_at"), day_end) / 3600).alias("hours")
    )
    return (
        delays.groupBy("hours")
        .count()
        .withColumn("wait_hours", F.explode(F.lit(list(wait_hours))))
        .groupBy("wait_hours")
        .agg(
            F.expr("sum(count) AS n_revisions"),
            F.expr("sum(if(hours <= wait_hours, count, 0)) AS n_received"),
        )
        .selectExpr("*", "n_received / n_revisions AS received_share")
    )


def misspelt_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Report misspelt pairs that silently skip conversion, along with the intended spelling."""
    return find_misspelt_pairs(*read_tables(spark, folder, *INPUT_TABLES))


def misfiled_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Report ticks whose currency pair differs from their security's dominant pair."""
    return find_misfiled_ticks(read_table(spark, folder, "price_ticks"))


def conversion_rounding_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Report each pair's precision loss from rounding converted prices to two decimals."""
    return compute_rounding_losses(
        adjust_ticks(*read_tables(spark, folder, *INPUT_TABLES))
    )


def revision_wait_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report how long after the end of a day its quotes and snapshots become final."""

    def count_feed_arrivals(feed: str, time: str) -> DataFrame:
        counts = count_revision_arrivals(read_table(spark, folder, feed), time)
        return counts.select(F.lit(feed).alias("feed"), "*")

    quote_arrivals = count_feed_arrivals("spot_revisions", "timestamp")
    return quote_arrivals.unionByName(
        count_feed_arrivals("snapshot_revisions", "snap_time")
    )
