"""Tests for price adjustment, with one hand-computed case per rule."""

from __future__ import annotations

import pytest

from tests.support import INF, NAN, assert_same_rows, at, create_df, collect_rows
from tickloom.functions.conversion import NO_FACTOR, NO_SPOT_RATE
from tickloom.plans.adjustment import PRICES_SCHEMA, adjust_prices
from tickloom.sources.tables import QUOTES_SCHEMA, RULES_SCHEMA


def converted(price):
    return price, True, False, ""


def unchanged(price):
    return price, False, False, ""


def failed(reason):
    return None, False, True, reason


# Each case holds a price, quotes as (age in seconds, rate), rules as (flag, factor),
# and the expected outcomes.
CASES = {
    "divides, adds and rounds": (
        156.0,
        [(2287, 0.002)],
        [(True, 1000.0)],
        [converted(0.16)],
    ),
    "false flag": (200.0, [(1800, 1.1)], [(False, 99.0)], [unchanged(200.0)]),
    "null flag": (1.23456, [(1800, 1.0)], [(None, 10.0)], [unchanged(1.23456)]),
    "no rule": (1.23456, [], [], [unchanged(1.23456)]),
    "stale quote": (99.0, [(5400, 1.25)], [(True, 100.0)], [failed(NO_SPOT_RATE)]),
    "quote just inside the hour": (
        500.0,
        [(3599, 0.0088)],
        [(True, 100.0)],
        [converted(5.01)],
    ),
    "quote exactly an hour old": (
        100.0,
        [(3600, 1.0)],
        [(True, 10.0)],
        [failed(NO_SPOT_RATE)],
    ),
    "quote at the same instant": (100.0, [(0, 1.0)], [(True, 10.0)], [converted(11.0)]),
    "quote from the future": (
        100.0,
        [(-1e-6, 1.0)],
        [(True, 10.0)],
        [failed(NO_SPOT_RATE)],
    ),
    "latest quote": (
        100.0,
        [(1800, 23150.0), (900, 23151.0)],
        [(True, 1.0)],
        [converted(23251.0)],
    ),
    "rival quotes": (
        100.0,
        [(60, 1.0), (60, 2.0), (60, None)],
        [(True, 10.0)],
        [converted(12.0)],
    ),
    "null latest rate": (
        100.0,
        [(90, 1.0), (60, None)],
        [(True, 10.0)],
        [failed(NO_SPOT_RATE)],
    ),
    "factor is blamed first": (100.0, [], [(True, None)], [failed(NO_FACTOR)]),
    "null price": (None, [(60, 1.0)], [(True, 10.0)], [converted(None)]),
    "two rules": (
        10.0,
        [(6, 1.0)],
        [(True, 1.0), (True, 10.0)],
        [converted(11.0), converted(2.0)],
    ),
    "zero factor": (-5.0, [(60, 1.0)], [(True, 0.0)], [converted(-INF)]),
    "negative zero factor": (-5.0, [(60, 1.0)], [(True, -0.0)], [converted(INF)]),
    "zero over zero": (0.0, [(60, 1.0)], [(True, 0.0)], [converted(NAN)]),
    "double just below a half": (1.005, [(60, 0.0)], [(True, 1.0)], [converted(1.0)]),
    "half goes up": (0.125, [(60, 0.0)], [(True, 1.0)], [converted(0.13)]),
    "negative half goes down": (-0.125, [(60, 0.0)], [(True, 1.0)], [converted(-0.13)]),
}


def adjust(spark, prices, quotes, rules, **options):
    inputs = (
        create_df(spark, prices, PRICES_SCHEMA),
        create_df(spark, quotes, QUOTES_SCHEMA),
        create_df(spark, rules, RULES_SCHEMA),
    )
    return collect_rows(adjust_prices(*inputs, **options))


@pytest.fixture(scope="module")
def outcomes(spark):
    """Run all cases in one batch, using each case name as its currency pair."""
    prices, quotes, rules = [], [], []
    for pair, (price, case_quotes, case_rules, _) in CASES.items():
        prices.append((pair, at(), price))
        quotes += [(at(seconds=-age), pair, rate) for age, rate in case_quotes]
        rules += [(pair, *rule) for rule in case_rules]
    return adjust(spark, prices, quotes, rules)


@pytest.mark.parametrize("case", CASES)
def test_conversion(outcomes, case):
    assert_same_rows(
        [row[3:] for row in outcomes if row[0] == case], CASES[case][3], tolerance=0
    )


def test_error_messages_are_stable():
    assert (NO_FACTOR, NO_SPOT_RATE) == (
        "No conversion factor",
        "No spot rate in window",
    )


def test_deduplicates_by_pair_and_timestamp_keeping_highest_price(spark):
    keys = [("A", at()), ("A", None), (None, at()), (None, None)]
    prices = [(*key, price) for key in keys for price in (1.0, None, 3.0, 2.0)]
    prices += [("B", at(), NAN), ("B", at(), INF)]
    deduplicated = [row[:3] for row in adjust(spark, prices, [], [])]
    assert_same_rows(deduplicated, [*((*key, 3.0) for key in keys), ("B", at(), NAN)])
    assert len(adjust(spark, prices, [], [], keep_duplicates=True)) == len(prices)


def test_null_and_misspelt_pairs_match_no_rule(spark):
    prices = [(pair, at(), 7.0) for pair in (None, "avobex", "AVOBEX ")]
    quotes = [(at(), pair, 1.0) for pair in (None, "AVOBEX")]
    rules = [(pair, True, 10.0) for pair in (None, "AVOBEX")]
    assert {row[3:] for row in adjust(spark, prices, quotes, rules)} == {unchanged(7.0)}
