"""Reports on the currency graph, with currencies as nodes and quoted pairs as edges.

Spark first reduces the quotes to one rate per pair and hour or day. The size of each graph is then
bounded by the number of three-letter codes, not by the volume of quotes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.operators.cells import (
    TIME_BUCKET,
    assign_time_buckets,
    replicate_to_adjacent_buckets,
)
from tickloom.operators.kernels import map_groups
from tickloom.operators.latest import get_latest_per_key
from tickloom.plans.adjustment import INPUT_TABLES, QUOTE_TTL, adjust_ticks
from tickloom.plans.series import get_hourly_rates, filter_valid_quotes
from tickloom.sources.storage import materialize
from tickloom.sources.tables import read_table, read_tables

REPORTING_CURRENCY = "AVO"

# A triangle is flagged as broken if the product of its rates differs from 1 by more than this.
TRIANGLE_TOLERANCE = 0.005


def _split_currency_pairs(rates: DataFrame) -> DataFrame:
    """Keep well-formed pairs and split them so ``rate`` is the price of ``base`` in ``counter``."""
    return (
        rates.filter(F.col("ccy_pair").rlike(r"\A[A-Z]{6}\z"))
        .selectExpr("*", "left(ccy_pair, 3) AS base", "right(ccy_pair, 3) AS counter")
        .filter("base != counter")
    )


def _find_triangles(quotes: DataFrame, tolerance: float) -> DataFrame:
    """Return the rows of ``check_triangles``, each with its three underlying ``quotes``.

    Triangles are found by intersecting the adjacency lists of each edge's endpoints. This avoids
    enumerating all pairs of a high-degree node's neighbours, most of which form no triangle.
    """

    def select_leg(is_direct: str) -> Column:
        """Select the direct quote for one direction, falling back to the inverted reverse quote."""
        return F.expr(
            f"max(struct({is_direct}, if({is_direct}, rate, 1 / rate) AS price, quote))"
        )

    edges = (
        _split_currency_pairs(get_hourly_rates(quotes))
        .selectExpr(
            "*", "least(base, counter) AS low", "greatest(base, counter) AS high"
        )
        .withColumn("quote", F.expr("struct(ccy_pair, timestamp AS quote_time, rate)"))
        .groupBy("rate_hour", "low", "high")
        .agg(
            F.struct(
                select_leg("base < counter").alias("up"),
                select_leg("base > counter").alias("down"),
            )
        )
        .toDF("rate_hour", "low", "high", "prices")
    )
    adjacency = edges.groupBy("rate_hour", "low").agg(
        F.expr("map_from_entries(collect_list(struct(high, prices))) AS later")
    )
    from_a = adjacency.selectExpr(
        "rate_hour", "low AS ccy_a", "later AS a", "explode(later) AS (ccy_b, ab)"
    )
    from_b = adjacency.selectExpr("rate_hour", "low AS ccy_b", "later AS b")
    return (
        from_a.join(from_b, ["rate_hour", "ccy_b"])
        .selectExpr("*", "explode(array_intersect(map_keys(a), map_keys(b))) AS ccy_c")
        .selectExpr("*", "array(ab.up, b[ccy_c].up, a[ccy_c].down) AS legs")
        .selectExpr(
            "rate_hour",
            "ccy_a",
            "ccy_b",
            "ccy_c",
            "legs[0].price * legs[1].price * legs[2].price AS loop_product",
            "legs.quote AS quotes",
        )
        .withColumn("is_broken", F.abs(F.col("loop_product") - 1) > tolerance)
    )


def check_triangles(
    quotes: DataFrame, tolerance: float = TRIANGLE_TOLERANCE
) -> DataFrame:
    """Compute the product of the hourly rates around each currency triangle, which should be 1."""
    return _find_triangles(quotes, tolerance).drop("quotes")


def find_suspect_quotes(
    quotes: DataFrame, tolerance: float = TRIANGLE_TOLERANCE
) -> DataFrame:
    """Find the quotes that are the likely cause of each hour's broken triangles.

    A quote is suspect if over half of its triangles are broken and, in each of those, it ranks
    worse than both other quotes: it has more broken triangles, or as many out of a smaller total.
    """
    quote_window = Window.partitionBy("rate_hour", "quote")
    severity_window = Window.partitionBy(
        "rate_hour", "ccy_a", "ccy_b", "ccy_c"
    ).orderBy(F.desc("n_broken"), "n_triangles")
    return (
        _find_triangles(quotes, tolerance)
        .withColumn("quote", F.explode("quotes"))
        .repartition("rate_hour")
        .withColumn("n_triangles", F.count("*").over(quote_window).cast("int"))
        .withColumn("n_broken", F.count_if("is_broken").over(quote_window).cast("int"))
        .filter("is_broken")
        .withColumn("n_as_bad", F.count("*").over(severity_window))
        .groupBy("rate_hour", "quote", "n_triangles", "n_broken")
        .agg(F.expr("max(n_as_bad) = 1 AS stands_out"))
        .filter("stands_out AND 2 * n_broken > n_triangles")
        .selectExpr("rate_hour", "quote.*", "n_triangles", "n_broken")
        .withColumnRenamed("rate", "spot_mid_rate")
    )


def trace_suspect_quotes(
    ticks: DataFrame, quotes: DataFrame, rules: DataFrame
) -> DataFrame:
    """Left join each suspect quote to the converted prices that used it."""
    suspects = materialize(find_suspect_quotes(quotes))
    quote_keys = ["ccy_pair", "quote_time"]
    buckets = replicate_to_adjacent_buckets(
        suspects, "quote_time", QUOTE_TTL, QUOTE_TTL
    )

    # A suspect quote can only be used by a tick, or superseded, in its own hour or the next.
    def filter_to_buckets(df: DataFrame) -> DataFrame:
        bucketed = assign_time_buckets(df, "timestamp", QUOTE_TTL)
        return materialize(
            bucketed.join(buckets, ["ccy_pair", TIME_BUCKET], "left_semi").drop(
                TIME_BUCKET
            )
        )

    prices = adjust_ticks(
        filter_to_buckets(ticks), filter_to_buckets(quotes), rules
    ).filter("conversion_applied")
    return suspects.join(prices, [*quote_keys, "spot_mid_rate"], "left").select(
        *suspects.columns, "security_id", "timestamp", "price", "new_price"
    )


def _find_shortest_routes(
    bases: np.ndarray, counters: np.ndarray, rates: np.ndarray, target: str
) -> Iterator[tuple]:
    """Run a breadth-first search from ``target``. Sorted frontiers break ties alphabetically."""
    adjacency: dict[str, dict[str, float]] = defaultdict(dict)
    for base, counter, rate in zip(bases, counters, rates):
        adjacency[counter][base] = rate
        adjacency[base].setdefault(counter, 1 / rate)

    routes = {target: ([target], 0, 1.0)}
    frontier = [target]
    while frontier:
        next_frontier = []
        for node in sorted(frontier):
            route, hops, value = routes[node]
            for currency, price in adjacency.get(node, {}).items():
                if currency not in routes:
                    routes[currency] = ([currency, *route], hops + 1, price * value)
                    next_frontier.append(currency)
        frontier = next_frontier
    for currency in adjacency:
        yield currency, *routes.get(currency, (None, None, None))


def route_to_currency(quotes: DataFrame, target: str = REPORTING_CURRENCY) -> DataFrame:
    """Value each currency in ``target`` at daily closing rates, using the fewest quoted pairs."""
    valid_quotes = filter_valid_quotes(quotes).selectExpr(
        "*", "date(timestamp) AS quote_date"
    )
    closes = get_latest_per_key(valid_quotes, ["ccy_pair", "quote_date"], ["timestamp"])
    return map_groups(
        _split_currency_pairs(closes),
        ["quote_date"],
        ["base", "counter", "rate"],
        partial(_find_shortest_routes, target=target),
        "currency string, route array<string>, n_hops int, unit_value double",
    )


def _solve_currency_values(
    bases: np.ndarray, counters: np.ndarray, rates: np.ndarray
) -> Iterator[tuple]:
    """Solve the graph's Laplacian system for log values, fixing each component's anchor at zero."""
    currencies, endpoints = np.unique(
        np.concatenate([bases, counters]), return_inverse=True
    )
    base_idx, counter_idx = np.split(endpoints, 2)
    neighbours = np.concatenate([counter_idx, base_idx])
    n_currencies = len(currencies)

    anchor_idx = np.arange(n_currencies)
    while (anchor_idx[base_idx] != anchor_idx[counter_idx]).any():
        np.minimum.at(anchor_idx, endpoints, anchor_idx[neighbours])

    degrees = np.bincount(endpoints)
    laplacian = np.diag(degrees.astype(float))
    np.subtract.at(laplacian, (endpoints, neighbours), 1.0)
    rhs = np.bincount(endpoints, np.concatenate([np.log(rates), -np.log(rates)]))
    is_free = anchor_idx != np.arange(n_currencies)
    log_values = np.zeros(n_currencies)
    log_values[is_free] = np.linalg.solve(
        laplacian[np.ix_(is_free, is_free)], rhs[is_free]
    )
    return zip(
        currencies,
        currencies[anchor_idx],
        np.exp(log_values).tolist(),
        degrees.tolist(),
    )


def reconcile_rates(quotes: DataFrame) -> DataFrame:
    """Estimate one value per currency and hour with a least-squares fit to the log rates.

    Values are in units of ``anchor``, the alphabetically first currency in the connected component.
    """
    return map_groups(
        _split_currency_pairs(get_hourly_rates(quotes)),
        ["rate_hour"],
        ["base", "counter", "rate"],
        _solve_currency_values,
        "currency string, anchor string, unit_value double, n_pairs int",
    )


def cross_rate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the hourly cross rates in each currency triangle are consistent."""
    return check_triangles(read_table(spark, folder, "spot_quotes"))


def suspect_spot_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Report the quotes that break each hour's currency triangles and the prices that used them."""
    return trace_suspect_quotes(*read_tables(spark, folder, *INPUT_TABLES))


def currency_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Value every currency in the reporting currency each day, via the shortest conversion path."""
    return route_to_currency(read_table(spark, folder, "spot_quotes"))


def implied_currency_values(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each hour's rates into one value per currency, for deriving cross rates."""
    return reconcile_rates(read_table(spark, folder, "spot_quotes"))
