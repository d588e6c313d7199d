"""Reports on quote coverage of ticks: outages and the effect of the quote age limit."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.nulls import all_not_null
from tickloom.functions.times import elapsed_seconds, hour_start, interval
from tickloom.operators.hourly import HourlySeries
from tickloom.plans.adjustment import QUOTE_TTL, match_quotes
from tickloom.sources.storage import materialize
from tickloom.sources.tables import read_tables

LIMIT_MINUTES = (1, 5, 15, 60, 240, 1440)


def find_outages(quotes: DataFrame) -> DataFrame:
    """Find the gaps ``[stale_from, stale_until)`` between a quote's expiry and the next quote."""
    # An outage cannot start and end in the same clock hour, so only the first and last quote of
    # each hour are needed.
    hourly_bounds = (
        quotes.filter(all_not_null("ccy_pair", "timestamp"))
        .groupBy("ccy_pair", hour_start("timestamp").alias("hour"))
        .agg(
            F.expr("min(timestamp) AS stale_until"),
            F.expr("max(timestamp) AS last_time"),
        )
    )
    expiry = HourlySeries("ccy_pair", time="hour").lag("last_time") + interval(
        QUOTE_TTL
    )
    periods = hourly_bounds.select(
        "ccy_pair", expiry.alias("stale_from"), "stale_until"
    )
    return periods.filter("stale_from < stale_until")


def compute_outage_impact(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Return each outage with its duration and the number of affected ticks and securities."""
    outages = materialize(find_outages(quotes))
    # A pair has at most 24 outages per day, so joining on day bounds the comparisons per tick.
    days = F.expr("sequence(date(stale_from), date(stale_until))")
    outages_by_day = outages.withColumn("day", F.explode(days))
    affected_counts = (
        ticks.selectExpr(
            "ccy_pair", "security_id", "timestamp", "date(timestamp) AS day"
        )
        .join(outages_by_day, ["ccy_pair", "day"])
        .filter("timestamp >= stale_from AND timestamp < stale_until")
        .groupBy("ccy_pair", "stale_from")
        .agg(
            F.expr("count(*) AS n_ticks"),
            F.expr("count(DISTINCT security_id) AS n_securities"),
        )
    )
    return outages.join(affected_counts, ["ccy_pair", "stale_from"], "left").select(
        *outages.columns,
        elapsed_seconds(F.col("stale_until"), F.col("stale_from")).alias(
            "stale_seconds"
        ),
        F.expr("nvl(n_ticks, 0) AS n_ticks"),
        F.expr("nvl(n_securities, 0) AS n_securities"),
    )


def sweep_age_limits(
    ticks: DataFrame, quotes: DataFrame, limit_minutes: Sequence[int] = LIMIT_MINUTES
) -> DataFrame:
    """Count the ticks that match a rate per pair and age limit, using one join for all limits."""
    limits = {minutes: timedelta(minutes=minutes) for minutes in limit_minutes}
    valid_ticks = ticks.filter(all_not_null("ccy_pair", "timestamp")).selectExpr(
        "ccy_pair", "timestamp"
    )
    quote_ages = match_quotes(
        valid_ticks, quotes, max_age=max(limits.values())
    ).selectExpr(
        "ccy_pair", "if(spot_mid_rate IS NULL, NULL, timestamp - quote_time) AS age"
    )
    match_counts = (
        F.struct(
            F.lit(minutes).alias("limit_minutes"),
            F.count("*").alias("n_ticks"),
            F.count_if(F.col("age") < interval(limit)).alias("n_matched"),
        )
        for minutes, limit in limits.items()
    )
    return (
        quote_ages.groupBy("ccy_pair")
        .agg(F.array(*match_counts).alias("matches"))
        .selectExpr("ccy_pair", "inline(matches)")
        .selectExpr("*", "n_matched / n_ticks AS matched_share")
    )


def spot_outages(spark: SparkSession, folder: str) -> DataFrame:
    """List the periods in which a pair's latest quote was stale, with affected tick counts."""
    return compute_outage_impact(
        *read_tables(spark, folder, "price_ticks", "spot_quotes")
    )


def staleness_limit_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many ticks would match a rate under different quote age limits."""
    return sweep_age_limits(*read_tables(spark, folder, "price_ticks", "spot_quotes"))
